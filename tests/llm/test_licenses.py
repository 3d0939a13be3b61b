import re

from pyspark.sql import functions as F

from clickpulse.llm.licenses import BASE_PHRASES, LICENSES, scan_licenses
from tests.llm.rows import by_id, documents


def words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def places(found, phrase):
    spelled = phrase.split()
    return [i for i in range(len(found)) if found[i : i + len(spelled)] == spelled]


def expected(text):
    found = words(text)
    base = {label: places(found, phrase) for phrase, label in BASE_PHRASES.items()}
    starts = [i for at in base.values() for i in at]
    share = {name: sum(bool(places(found, p)) for p in wanted) / len(wanted) for name, wanted in LICENSES.items()}
    share |= {label: float(bool(at)) for label, at in base.items()}
    return (
        len(found),
        len(starts),
        min(starts, default=None),
        max(starts, default=None),
        ",".join(sorted(label for label, at in base.items() if at)),
        ",".join(sorted(name for name, x in share.items() if x == 1)),
        max(share.values()),
    )


TEXTS = [
    "Licensed under the Apache License, Version 2.0.",
    "Apache License 3",
    "CC BY-SA 4.0; cc-by cc by cc by",
    "GNU General Public License. All rights  reserved. all\nrights\treserved",
    "General public, licence; general general public license license",
    "Permission is hereby granted, free of charge, to any person. The software is provided \"AS IS\"",
    "all rights", "rights reserved all", "reserved", "", None, "  ,,  ", "K all rights reſerved", "cafécc by", " cc by", ",all rights reserved,",
    "All rights reserved. MIT license\u2028 and cc by", "license\x85 reserved\u2029 general public license", "all rights reserved\u2028",
    "word " * 50_000 + "all rights reserved",
    "all rights reserved " * 3000,
]


def test_equals_a_plain_search(spark):
    found = by_id(scan_licenses(documents(spark, TEXTS)))
    for i, text in enumerate(TEXTS):
        assert tuple(found[i])[1:] == expected(text), text and text[:80]


def test_clashing_columns_repeated_rows_and_an_empty_table(spark):
    docs = documents(spark, [(1, "cc by"), (1, "cc by"), (None, "cc by")]).withColumn("words", F.lit(1)).withColumn("places", F.lit(2))
    assert [r.n_base for r in scan_licenses(docs).collect()] == [1, 1, 1]
    assert scan_licenses(docs.limit(0)).count() == 0


def test_very_many_matches_in_one_text(spark):
    row = scan_licenses(documents(spark, ["All rights reserved. " * 100_000])).first()
    assert (row.n_base, row.first_word, row.last_word, row.base_labels) == (100_000, 0, 299_997, "reserved")
