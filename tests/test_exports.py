"""CSV export lines: the regex field splitter against a plain Python parser of the same rules,
plus quarantine and ingestion bookkeeping."""

import pytest
from pyspark.sql import functions as F

from marketlens import jobs, schemas
from marketlens.functions.csv_text import has_unclosed_quote, split_fields
from marketlens.plans import ingest
from marketlens.sources import exports, tables


def plain_split(line):
    """Field values and an unclosed-quote flag, by the export format's rules, char by char."""
    fields, i, n = [], 0, len(line)
    while True:
        if i < n and line[i] == '"':
            j, buf = i + 1, []
            while True:
                k = line.find('"', j)
                if k < 0:
                    fields.append("".join(buf) + line[j:])
                    return [f if f != "" else None for f in fields], True
                if k + 1 < n and line[k + 1] == '"':
                    buf.append(line[j:k + 1])
                    j = k + 2
                    continue
                buf.append(line[j:k])
                break
            e = line.find(",", k + 1)
            fields.append("".join(buf) + (line[k + 1:] if e < 0 else line[k + 1:e]))
            if e < 0:
                break
            i = e + 1
        else:
            e = line.find(",", i)
            if e < 0:
                fields.append(line[i:])
                break
            fields.append(line[i:e])
            i = e + 1
    return [f if f != "" else None for f in fields], False


ODD_LINES = [
    'a,b,c',
    '"x ""quoted"", with comma",2',
    '"unclosed, runs, on',
    '"""',
    '""',
    'a,,',
    ',',
    '"ab"tail,next',
    'plain "quote" inside,z',
    '"ends with doubled"""',
    'ümlaut,emoji 🎮,"§,§"',
]


def test_split_matches_reference_on_odd_lines(spark):
    df = spark.createDataFrame([(s,) for s in ODD_LINES], "line string")
    got = df.select("line", split_fields("line").alias("f"),
                    has_unclosed_quote("line").alias("u")).collect()
    for row in got:
        fields, unclosed = plain_split(row["line"])
        assert list(row["f"]) == fields, row["line"]
        assert row["u"] == unclosed, row["line"]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_split_matches_reference_on_all_export_lines(spark, request, which):
    data_dir = request.getfixturevalue(which)
    lines = exports.data_lines(tables.export_lines(spark, data_dir))
    got = lines.select("text", split_fields("text").alias("f"),
                       has_unclosed_quote("text").alias("u")).collect()
    assert got
    for row in got:
        fields, unclosed = plain_split(row["text"])
        assert list(row["f"]) == fields, row["text"]
        assert row["u"] == unclosed, row["text"]


def test_scan_apps_binds_by_position_and_keeps_bad_rows(spark, sf001):
    scanned = jobs.scan_apps_csv(spark, sf001)
    lines = exports.data_lines(tables.export_lines(spark, sf001), exports.LISTINGS_PREFIX)
    assert scanned.count() == lines.count()
    assert scanned.columns == ["file_name", "line_no", *schemas.LISTING_COLUMNS]
    assert dict(scanned.dtypes)["last_updated"] == "date"


def test_quarantine_reasons(spark):
    rows = [("exports/listings/x.csv", 1, schemas.LISTING_HEADER),
            ("exports/listings/x.csv", 2, schemas.LISTING_HEADER + "\r"),
            ("exports/listings/x.csv", 3, "a,b"),
            ("exports/listings/x.csv", 4, '"open,' + ",".join(["1"] * 12)),
            ("exports/listings/x.csv", 5, ",".join(["1"] * 13)),
            ("exports/listings/x.csv", 6, "\r"),
            ("exports/reviews/y.csv", 2, "a,b,c,d,e"),
            ("exports/reviews/y.csv", 3, "a,b,c,d,e,f")]
    df = spark.createDataFrame(rows, schemas.EXPORT_LINES)
    got = sorted((r.file_name, r.line_no, r.reason)
                 for r in exports.quarantine_bad_lines(df).collect())
    assert got == [("exports/listings/x.csv", 2, "repeated_header"),
                   ("exports/listings/x.csv", 3, "field_count"),
                   ("exports/listings/x.csv", 4, "unclosed_quote"),
                   ("exports/reviews/y.csv", 3, "field_count")]


def test_ingest_accounts_for_every_line_and_restarts(spark, sf001, tmp_folder):
    lines = tables.export_lines(spark, sf001)
    first = ingest.ingest_export_files(spark, lines, tmp_folder).collect()
    assert first
    for r in first:
        assert r.parsed_rows + r.quarantined == r.data_lines
    expected = exports.data_lines(lines).groupBy("file_name").count().collect()
    assert {(r.file_name, r["count"]) for r in expected} == {
        (r.file_name, r.data_lines) for r in first}
    again = ingest.ingest_export_files(spark, lines, tmp_folder).collect()
    assert sorted(again) == sorted(first)
    parsed = ingest.committed(spark, tmp_folder, "listings").count() + ingest.committed(
        spark, tmp_folder, "reviews").count()
    assert parsed == sum(r.parsed_rows for r in first)


def test_ingest_ignores_an_uncommitted_batch(spark, sf001, tmp_folder):
    lines = tables.export_lines(spark, sf001)
    # A stopped run: data written for a batch whose file log never got written.
    stray = exports.scan_listing_exports(lines).withColumn("batch", F.lit("stopped"))
    stray.drop("batch").write.parquet(f"{tmp_folder}/listings/batch=stopped")
    summary = ingest.ingest_export_files(spark, lines, tmp_folder).collect()
    listed = ingest.committed(spark, tmp_folder, "listings").count()
    assert listed == sum(r.parsed_rows for r in summary if r.kind == "listings")
