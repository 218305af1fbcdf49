"""Licences named in texts, by ordered signature rules.

The words present in a text select the rules that can match, and each of those
is a regular expression over the text's words. Where finds overlap, one that lies
inside another is dropped; of finds at the same place the first rule's stays.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Phrases whose every occurrence is reported, overlapped or not.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

#: Label, word that must be present, and how the licence is written, in words. First match first.
NAMES = """
agpl          affero      (?:gnu )?affero general public licen[sc]e
agpl          agpl        agpl
lgpl          lesser      (?:gnu )?lesser general public licen[sc]e
lgpl          library     gnu library general public licen[sc]e
lgpl          lgpl        lgpl
gfdl          documentation (?:gnu )?free documentation licen[sc]e
gfdl          gfdl        gfdl
gpl           general     (?:gnu )?general public licen[sc]e
gpl           gpl         (?:gnu )?gpl
apache        apache      apache (?:software )?licen[sc]e
apache        apache      apache(?= 2 0 )
mit           mit         mit(?: x11)? licen[sc]e
mit           expat       expat licen[sc]e
x11           x11         x11 licen[sc]e
bsd-4-clause  bsd         (?:bsd 4 clause|4 clause bsd|original bsd)(?: licen[sc]e)?
bsd-3-clause  bsd         (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd|revised bsd)(?: licen[sc]e)?
bsd-2-clause  bsd         (?:bsd 2 clause|2 clause bsd|simplified bsd)(?: licen[sc]e)?
bsd-3-clause  bsd3        bsd3
bsd-2-clause  bsd2        bsd2
apache        apachev2    apachev2
bsd-2-clause  freebsd     freebsd licen[sc]e
bsd-0-clause  0bsd        0bsd
bsd           bsd         bsd(?: style)? licen[sc]e
isc           isc         isc licen[sc]e
mpl           mozilla     mozilla public licen[sc]e
mpl           mpl         mpl
epl           eclipse     eclipse public licen[sc]e
epl           epl         epl(?= [12] 0 )
edl           distribution eclipse distribution licen[sc]e
cddl          development common development and distribution licen[sc]e
cddl          cddl        cddl
cpl           common      common public licen[sc]e
ipl           ibm         ibm public licen[sc]e
eupl          european    european union public licen[sc]e
eupl          eupl        eupl
cecill        cecill      cecill
artistic      artistic    (?:perl )?artistic licen[sc]e
boost         boost       boost software licen[sc]e
zlib          zlib        zlib(?: libpng)? licen[sc]e
libpng        libpng      libpng licen[sc]e
python        python      python(?: software foundation)? licen[sc]e
ruby          ruby        ruby licen[sc]e
php           php         php licen[sc]e
postgresql    postgresql  postgresql licen[sc]e
openssl       openssl     openssl licen[sc]e
vim           vim         vim licen[sc]e
w3c           w3c         w3c (?:software|document)(?: notice and)? licen[sc]e
ofl           font        (?:sil )?open font licen[sc]e
ofl           ofl         ofl(?= 1 [01] )
ncsa          ncsa        (?:university of illinois )?ncsa(?: open source)? licen[sc]e
unicode       unicode     unicode(?: inc)? licen[sc]e
icu           icu         icu licen[sc]e
curl          curl        curl licen[sc]e
json          json        json licen[sc]e
ms-pl         microsoft   microsoft public licen[sc]e
ms-rl         microsoft   microsoft reciprocal licen[sc]e
afl           academic    academic free licen[sc]e
osl           open        open software licen[sc]e
odbl          database    open (?:data commons open )?database licen[sc]e
odc-by        attribution open data commons attribution licen[sc]e
pddl          domain      public domain dedication and licen[sc]e
cdla          community   community data licen[sc]e agreement
sspl          server      server side public licen[sc]e
busl          business    business source licen[sc]e
elastic       elastic     elastic licen[sc]e
commons-clause clause     commons clause
openrail      openrail    (?:creativeml |bigscience )?openrail(?: [ms])?(?: licen[sc]e)?
llama         llama       llama(?: [0-9])*(?: community)? licen[sc]e
wtfpl         wtfpl       wtfpl
unlicense     unlicense   (?:the )?unlicense
cc0           cc0         cc0
cc0           zero        creative commons zero
cc-by-nc-sa   cc          cc by nc sa
cc-by-nc-nd   cc          cc by nc nd
cc-by-nc      cc          cc by nc
cc-by-nd      cc          cc by nd
cc-by-sa      cc          cc by sa
cc-by         cc          cc by
cc-by-nc-sa   creative    creative commons attribution non ?commercial share ?alike
cc-by-nc-nd   creative    creative commons attribution non ?commercial no ?deriv(?:ative)?s
cc-by-nc      creative    creative commons attribution non ?commercial
cc-by-nd      creative    creative commons attribution no ?deriv(?:ative)?s
cc-by-sa      creative    creative commons attribution share ?alike
cc-by         creative    creative commons attribution
creative-commons creative creative commons(?: licen[sc]es?)?
public-domain domain      (?:in|into|to) the public domain
proprietary   reserved    all rights reserved
"""

#: How sure a rule is, and what may stand around a licence's name, from most to least telling.
FORMS = (
    (1.0, "(?:is |are |be )?(?:licen[sc]ed|released|distributed|available|published) under (?:the |a |an )?(?:terms of the )?"
          "(?:{name})(?: licen[sc]e)?(?:,? (?:version|v) ?[0-9]+(?: [0-9]+)?| v?[0-9]+(?: [0-9]+)?)?"),
    (0.9, "(?:{name})(?: licen[sc]e)?(?: (?:version|v) ?[0-9]+(?: [0-9]+)?| v?[0-9]+(?: [0-9]+)?)"),
    (0.7, "(?:{name})"),
)

#: Label and SPDX identifier, in words, without the version numbers that may follow. First match first.
IDENTIFIERS = """
agpl          agpl
lgpl          lgpl
lgpl          lgpllr
gfdl          gfdl
gpl           gpl
apache        apache
mit           mit
x11           x11
bsd-4-clause  bsd 4 clause
bsd-3-clause  bsd 3 clause
bsd-2-clause  bsd 2 clause
bsd-0-clause  0bsd
bsd           bsd
isc           isc
mpl           mpl
epl           epl
cddl          cddl
cpl           cpl
ipl           ipl
eupl          eupl
cecill        cecill
artistic      artistic
boost         bsl
zlib          zlib
libpng        libpng
python        python
python        psf
ruby          ruby
php           php
postgresql    postgresql
openssl       openssl
vim           vim
w3c           w3c
ofl           ofl
ncsa          ncsa
unicode       unicode
icu           icu
curl          curl
json          json
ms-pl         ms pl
ms-rl         ms rl
afl           afl
osl           osl
odbl          odbl
odc-by        odc by
pddl          pddl
cdla          cdla
sspl          sspl
busl          busl
elastic       elastic
wtfpl         wtfpl
unlicense     unlicense
cc0           cc0
cc-by-nc-sa   cc by nc sa
cc-by-nc-nd   cc by nc nd
cc-by-nc      cc by nc
cc-by-nd      cc by nd
cc-by-sa      cc by sa
cc-by         cc by
public-domain cc pddc
"""

# An identifier stands after the tag, or further on in an expression such as "MIT OR (Apache-2.0 AND ISC)".
_TAG = "spdx licen[sc]e identifier "
_VERSION = "(?: [0-9]{1,4})?(?: [0-9]{1,4})?(?: only| or later)?"
_TERM = ("(?:" + "|".join(line.split(None, 1)[1] for line in IDENTIFIERS.strip().splitlines())
         + f"){_VERSION}(?: with [0-9a-z ]{{1,40}})? (?:or|and) ")
# Written out, as what is looked for backwards may not repeat: up to three identifiers before this one.
_EARLIER = f"{_TAG}{_TERM}(?:{_TERM})?(?:{_TERM})?"
#: How sure a rule is, word that must be present (None: the identifier's first), and what introduces an identifier.
INTRODUCED = (
    (1.0, "spdx", f"(?:{_TAG}{{name}}|{{name}}(?<={_EARLIER}{{name}})){_VERSION}"),
    (0.9, None, f"(?:is |are |be )?(?:licen[sc]ed|released) under (?:the )?{{name}}{_VERSION}"),
)

#: Abbreviations that are written together with the version, as in "GPLv3", and their main versions.
JOINED = {
    "agpl": "13", "lgpl": "23", "gfdl": "1", "gpl": "123", "mpl": "12", "epl": "12", "cddl": "1", "eupl": "1",
    "cecill": "12", "ofl": "1", "afl": "123", "osl": "123", "sspl": "1",
}

#: Label, word that must be present, and wording of the licences themselves, in words. First match first.
SIGNATURES = """
mit           obtaining    permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software
ncsa          obtaining    permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal with the software
boost         organization permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation
json          evil         the software shall be used for good not evil
bsd-4-clause  advertising  redistribution and use in source and binary forms with or without modification are permitted(?= (?:[^ ]+ ){0,160}all advertising materials mentioning features)
bsd-3-clause  endorse      redistribution and use in source and binary forms with or without modification are permitted(?= (?:[^ ]+ ){0,160}may (?:not )?be used to endorse or promote)
bsd-2-clause  redistribution redistribution and use in source and binary forms with or without modification are permitted
isc           fee          permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted(?= provided)
bsd-0-clause  fee          permission to use copy modify and (?:or )?distribute this software for any purpose with or without fee is hereby granted
postgresql    agreement    permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
zlib          alter        permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely
apache        compliance   you may not use this file except in compliance with the license
apache        contributor  each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable copyright license
gpl           freedom      the licenses for most software (?:and other practical works )?are designed to take away your freedom to share and change (?:it|the works)(?= by contrast the gnu general public license is )
gpl           redistribute you can redistribute it and or modify it under the terms of (?:version [23] of )?the gnu general public license
lgpl          redistribute you can redistribute it and or modify it under the terms of (?:version [23] of )?the gnu (?:lesser|library) general public license
agpl          network      remote network interaction use with the gnu general public license
mpl           mpl          if a copy of the mpl was not distributed with this file
mpl           contents     the contents of this file are subject to the mozilla public license
cddl          contents     the contents of this file are subject to the terms of the common development and distribution license
epl           accompanying this program and the accompanying materials are made available under the terms of the eclipse public license
artistic      package      the intent of this document is to state the conditions under which a package may be copied
python        psf          this license agreement is between the python software foundation psf and the individual or organization
openssl       openssl      this product includes software developed by the openssl project
unlicense     unencumbered this is free and unencumbered software released into the public domain
wtfpl         fuck         (?:you )?just do what the fuck you want to
cc0           waived       waived all copyright and related or neighbou?ring rights
cc0           creativecommons creativecommons org publicdomain zero
public-domain creativecommons creativecommons org (?:publicdomain mark|licenses publicdomain)
cc-by-nc-sa   creativecommons creativecommons org licenses by nc sa
cc-by-nc-nd   creativecommons creativecommons org licenses by nc nd
cc-by-nc      creativecommons creativecommons org licenses by nc
cc-by-nd      creativecommons creativecommons org licenses by nd
cc-by-sa      creativecommons creativecommons org licenses by sa
cc-by         creativecommons creativecommons org licenses by
mit           mit          licen[sc]e mit
isc           isc          licen[sc]e isc
apache        apache       licen[sc]e apache(?: 2(?: 0)?)?
gpl           gpl          licen[sc]e gpl(?: [0-9](?: 0)?)?(?: only| or later)?
bsd-3-clause  bsd          licen[sc]e bsd 3 clause
bsd-2-clause  bsd          licen[sc]e bsd 2 clause
"""

# What stands between words: ASCII characters other than letters and digits.
_BREAK = r"[\p{ASCII}&&\P{Alnum}]+"
_FOUND = "array<struct<start:bigint,negative_end:bigint,rule:int,label:string,phrase:boolean,certainty:double>>"


def _beside(wording: str, keyword: str) -> list[str]:
    """Words of which every match has one: "license" as it is spelt, or the last word; else the keyword itself."""
    if wording.startswith("licen[sc]e ") or wording.endswith("licen[sc]e"):
        return ["license", "licence"]
    last = wording.split(" ")[-1]
    return [last if last.isalnum() else keyword]


def rules() -> list[dict]:
    """All rules in order: fixed phrases, SPDX identifiers, joined versions, licences' own wording, then each name in each form.

    A rule can only match texts with its ``keyword`` and one of the words ``beside`` it.
    """
    out = [
        {"label": label, "keyword": phrase.split()[0], "beside": _beside(phrase, phrase.split()[0]), "pattern": phrase, "phrase": True,
         "certainty": 0.7}
        for phrase, label in PHRASES.items()
    ]
    for certainty, word, form in INTRODUCED:
        for line in IDENTIFIERS.strip().splitlines():
            label, name = line.split(None, 1)
            out.append({"label": label, "keyword": word or name.split()[0],
                        "beside": _beside(name, word) if word else ["licensed", "licenced", "released"],
                        "pattern": form.replace("{name}", name), "phrase": False, "certainty": certainty})
    for label, versions in JOINED.items():
        for word in (f"{label}{v}{n}" for n in versions for v in ("v", "")):
            out.append({"label": label, "keyword": word, "beside": [word], "pattern": f"(?:gnu )?{word}(?: [0-9]+)?", "phrase": False,
                        "certainty": 0.9})
    for line in SIGNATURES.strip().splitlines():
        label, keyword, wording = line.split(None, 2)
        out.append({"label": label, "keyword": keyword, "beside": _beside(wording, keyword), "pattern": wording,
                    "phrase": False, "certainty": 1.0})
    for certainty, form in FORMS:
        for line in NAMES.strip().splitlines():
            label, keyword, name = line.split(None, 2)
            out.append({"label": label, "keyword": keyword, "beside": _beside(name, keyword),
                        "pattern": form.format(name=name), "phrase": False, "certainty": certainty})
    for i, rule in enumerate(out):
        rule |= {"rule": i, "pattern": f" (?:{rule['pattern']})(?= )"}
    return out


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """Use a value several times in an expression, but compute it once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _lower(text: Column) -> Column:
    """A to Z in lower case, and no other letter changed.

    ``lower`` is much faster than ``translate``, but it also makes ASCII letters of some others, such as the Kelvin sign.
    """
    upper = "".join(map(chr, range(65, 91)))
    ascii_only = F.length(text) == F.octet_length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, upper, upper.lower()))


def _spaces(text: Column) -> Column:
    return F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))


def _places(words: Column, rule: Column) -> Column:
    """Where a rule matches, counted in words. ``words`` has one space around each word."""
    begin = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(_FOUND).alias("out"))

    def step(state: Column, texts: Column) -> Column:
        start = state["at"] + _spaces(texts["between"])
        end = start + _spaces(texts["found"])
        place = F.struct(start.alias("start"), (-end).alias("negative_end"), rule["rule"].alias("rule"),
                         rule["label"].alias("label"), rule["phrase"].alias("phrase"), rule["certainty"].alias("certainty"))
        return F.struct(end.cast("bigint").alias("at"), F.concat(state["out"], F.array(place).cast(_FOUND)).alias("out"))

    def all_places(found: Column) -> Column:
        between = F.slice(F.split(words, rule["pattern"], -1), F.lit(1), F.size(found))
        texts = F.arrays_zip(found.alias("found"), between.alias("between"))
        return F.when(F.size(found) == 0, F.array().cast(_FOUND)).otherwise(
            F.aggregate(texts.cast("array<struct<found:string,between:string>>"), begin, step, lambda s: s["out"]))

    return _let(F.regexp_extract_all(words, rule["pattern"], F.lit(0)), all_places)


def _unless_inside(found: Column) -> Column:
    """Finds in order of place, without those that lie inside an earlier one."""
    begin = F.struct(F.lit(0).cast("bigint").alias("upto"), F.array().cast(_FOUND).alias("out"))

    def step(state: Column, place: Column) -> Column:
        end = -place["negative_end"]
        return F.when(end <= state["upto"], state).otherwise(
            F.struct(end.alias("upto"), F.concat(state["out"], F.array(place)).alias("out")))

    return F.aggregate(F.array_sort(found), begin, step, lambda s: s["out"])


def _readable(found: Column) -> Column:
    return F.transform(found, lambda p: F.struct(
        p["label"].alias("label"), p["start"].alias("start"), (-p["negative_end"]).alias("end"),
        p["certainty"].alias("certainty")))


def licences_in(text: Column) -> Column:
    """Per text a struct of ``n_words``, ``phrases`` and ``licences``.

    ``phrases`` has every occurrence of the fixed phrases, ``licences`` what the
    rules find after suppression; both are arrays of ``label``, ``start``, ``end``
    (in words from 0, end exclusive) and ``certainty`` (0 to 1). Null and empty
    texts have no words and name none.
    """
    words = F.array_remove(F.split(_lower(F.coalesce(text, F.lit(""))), _BREAK, -1), "")
    by_keyword = {word: [] for rule in rules() for word in rule["beside"]}
    for rule in rules():
        by_keyword.setdefault(rule["keyword"], []).append(rule)
    kind = "map<string,array<struct<rule:int,label:string,beside:array<string>,pattern:string,phrase:boolean,certainty:double>>>"
    table = F.from_json(F.lit(json.dumps(by_keyword)), kind)
    keywords = F.array(*map(F.lit, by_keyword))

    def find(words: Column) -> Column:
        possible = _let(F.array_intersect(words, keywords), lambda present: F.filter(
            F.flatten(F.transform(present, lambda word: table[word])),
            lambda rule: F.arrays_overlap(rule["beside"], present)))
        spaced = F.concat(F.lit(" "), F.array_join(words, " "), F.lit(" "))
        return _let(possible, lambda some: F.when(F.size(some) == 0, F.array().cast(_FOUND)).otherwise(
            _let(spaced, lambda s: F.flatten(F.transform(some, lambda rule: _places(s, rule))))))

    return _let(words, lambda w: _let(find(w), lambda f: F.struct(
        F.size(w).cast("bigint").alias("n_words"),
        _readable(F.array_sort(F.filter(f, lambda p: p["phrase"]))).alias("phrases"),
        _readable(_unless_inside(f)).alias("licences"))))
