import csv
import io

import pytest

from murmuration.sources import export


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_id string, line_no int, line string")


def test_parse_matches_csv_reader_on_well_formed_lines(spark):
    # Made-up export lines: quoted commas, doubled quotes, short rows, blanks, bad counts.
    body = [
        '2021-01-01 10:00:00,"hello, world",3,tag,10,20',
        '2021-01-01 10:01:00,"she said ""hi""",0,None,1,2',
        '2021-01-01 10:02:00,plain,x1,,5,6',
        '2021-01-01 10:03:00,short,1',
        "",
        '2021-01-01 10:04:00,"a ""b"", c",7,t2,8,9\r',
    ]
    rows = [("f1", 1, export.EXPORT_HEADER)] + [("f1", i + 2, line) for i, line in enumerate(body)]
    got = {r.line_no: r for r in export.parse_export_files(_lines(spark, rows)).collect()}

    for i, line in enumerate(body):
        line = line.rstrip("\r")
        if line == "":
            assert i + 2 not in got
            continue
        fields = next(csv.reader(io.StringIO(line)))
        fields += [""] * (6 - len(fields))
        row = got[i + 2]
        assert row.created == (fields[0] or None)
        assert row.text == (fields[1] or None)
        assert row.hashtag == (None if fields[3] in ("", "None") else fields[3])
        for name, value in zip(["retwc", "followers", "friends"], [fields[2], fields[4], fields[5]]):
            expected = int(value) if value.lstrip("-").isdigit() else None
            assert getattr(row, name) == expected


def test_long_quoted_field_parses(spark):
    # A made-up post text far longer than any real one, with a few doubled quotes inside.
    text = ("word, " * 40000) + '""quoted""' + ("x" * 50000)
    line = f'2021-01-01 10:00:00,"{text}",1,tag,2,3'
    rows = [("f1", 1, export.EXPORT_HEADER), ("f1", 2, line)]
    (row,) = export.parse_export_files(_lines(spark, rows)).collect()
    assert row.text == text.replace('""', '"')
    assert (row.retwc, row.hashtag, row.followers, row.friends) == (1, "tag", 2, 3)


def test_load_report_counts_dropped_and_short_lines(spark):
    # Made-up lines: one with broken quoting that splits into seven fields.
    rows = [
        ("f1", 1, export.EXPORT_HEADER),
        ("f1", 2, "a,b,1,t,2,3"),
        ("f1", 3, "a,b,c,d,e,f,g"),
        ("f1", 4, "a,b"),
        ("f1", 5, ""),
        ("f2", 1, "not a header"),
        ("f2", 2, "a,b,zz,t,2,3"),
    ]
    report = {r.file_id: r for r in export.export_load_report(_lines(spark, rows)).collect()}
    f1, f2 = report["f1"], report["f2"]
    assert (f1.lines, f1.header_ok, f1.kept, f1.too_many_fields, f1.short_rows, f1.blank_lines) == (5, 1, 2, 1, 1, 1)
    assert (f2.lines, f2.header_ok, f2.kept, f2.bad_numbers) == (2, 0, 1, 1)


def test_empty_fields_keep_their_places(spark):
    header = (1, 1, "created,text,retwc,hashtag,followers,friends")
    lines = [  # made up for the test
        (1, 2, ',"b\'first\'",1,None,2,3'),          # empty first field
        (1, 3, ",x,1,None,2,3,4"),                   # seven fields, the first empty
        (1, 4, "2026-03-02 10:00:00,y,1,None,2,3,"),  # an empty seventh field
        (1, 5, '2026-03-02 10:00:00,"' + '""' * 5000 + '",1,None,2,3'),
    ]
    rows = export.parse_export_files(spark.createDataFrame([header, *lines], "file_id long, line_no long, line string"))
    found = {r["line_no"]: r for r in rows.collect()}
    assert set(found) == {2, 5}
    assert (found[2]["created"], found[2]["text"], found[2]["retwc"], found[2]["friends"]) == (None, "b'first'", 1, 3)
    assert found[5]["text"] == '"' * 5000


def test_import_by_path_keeps_carriage_returns_inside_lines(spark, tmp_path):
    # Made-up files; the second ends its lines with a carriage return, and its first line is blank.
    one = f'{export.EXPORT_HEADER}\n2026-03-02 10:00:00,"b\'RT @ann: a\rb, ""c""\'",1,None,2,3\nx,y,1,t,2,3\nx,y,1,t,2,3\n\na,b,c,d,e,f,g\nshort\n'
    two = f"\r\n{export.EXPORT_HEADER}\r\n,,n/a,,,\r\n"
    (tmp_path / "7.csv").write_bytes(one.encode())
    (tmp_path / "12.csv").write_bytes(two.encode())
    found = [tuple(r) for r in export.import_csv_posts(spark, str(tmp_path)).collect()]
    assert sorted(found, key=repr) == sorted([
        (7, "2026-03-02 10:00:00", "b'RT @ann: a\rb, \"c\"'", ' a\rb, "c"', 1, None, 2, 3),
        (7, "x", "y", "y", 1, "t", 2, 3), (7, "x", "y", "y", 1, "t", 2, 3), (7, "short", None, "", None, None, None, None),
        (12, "created", "text", "text", None, "hashtag", None, None), (12, None, None, "", None, None, None, None)], key=repr)


def test_import_drops_one_header_from_files_read_in_parts(spark, tmp_path):
    lines = [export.EXPORT_HEADER] * 3 + [f"x,text {i},1,t,2,3" for i in range(3000)]
    for name in (1, 2):
        (tmp_path / f"{name}.csv").write_text("\n".join(lines) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4096")
    try:
        found = export.import_csv_posts(spark, str(tmp_path))
        assert found.rdd.getNumPartitions() > 5
        assert {r.file_id: r["count"] for r in found.groupBy("file_id").count().collect()} == {1: 3002, 2: 3002}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_import_of_a_missing_folder_names_it(spark, tmp_path):
    with pytest.raises(Exception, match="no-such-folder"):
        export.import_csv_posts(spark, str(tmp_path / "no-such-folder"))
