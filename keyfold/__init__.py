"""keyfold: keyed-aggregation jobs that run the same definition on a table or a stream.

The package turns raw text records (message-topic records or lines of landed
files) into typed rows, aggregates them by key, and keeps the stream's running
result equal to the batch answer over the data seen so far.

Layout:

* ``functions``  column expressions: UTF-8 decoding, literal splits, record rules
* ``sources``    stored topic tables, the Kafka connector, landed text files, seeds
* ``operators``  record extraction with quarantine, keyed aggregates, top-k,
                 frequent-item sketches, user-supplied functions, random splits
* ``plans``      one-definition keyed jobs and the named queries built from them
* ``streaming``  replay of tables as micro-batches, snapshot sinks, seeded and
                 custom state, subtractive state, topic-following jobs
"""

__version__ = "0.1.0"
