"""Where records come from: topic tables or Kafka, landed text files, seed tables."""
