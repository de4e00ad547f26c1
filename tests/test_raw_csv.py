"""Test raw CSV ingestion. The hand-written files are synthetic and deliberately malformed."""

import gzip
import random
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from menumood.jobs.ingestion import ingest
from menumood.schemas import POST_FIELDS, SALE_FIELDS
from menumood.session import with_settings
from menumood.sources import raw_csv
from tests import brute_force
from tests.samples import write_files
from tests.support import assert_same_rows, arrow_to_rows

NUMBERS = [
    *(
        "5",
        " 5 ",
        "5.0",
        "5.5",
        "-0",
        "007",
        "+5",
        ".5",
        "5.",
        "1e3",
        "inf",
        "$8.50",
        '"7,25"',
    ),
    *(
        "5\t",
        '"5\n"',
        "True",
        "False",
        "true",
        "NA",
        '"NaN"',
        "1.00005",
        "-1.00005",
        "٣",
    ),
    *(
        "9223372036854775807",
        "9223372036854775808",
        "99999999999999.99995",
        "0" * 50 + "1",
    ),
]
SALES_FILES = {
    "numbers.csv": "quantity_sold,actual_selling_price,has_promotion\n"
    + "\n".join(f"{number},{number},{number}" for number in NUMBERS),
    "misnamed.csv": "Date, restaurant_id,meal_type,meal_type\n1,2,first,second\n",
}
POST_FILES = {
    "plain.csv": "date,post_text\n2024-01-01, edge \n\n\n2024-01-02\n"
    "2024-01-03,one,two\nx,y,\n \n,\n",
    "windows.csv": '\ufeff\r\n"post_text",likes,date\r\n"a\r\n\r\nb",3,1/2/2024\r\n\r\n"",,"NA"',
    "quotes.csv": 'date,post_text\n"1","say ""hi"", \\"\n2,"""\n"""\n3,"a\n,b\n"\n""\n4,"x\ny",z\n',
    "a b+c%20é[1].csv": 'post_text\n🌮\n"'
    + 'many ""words""\n' * 5000
    + '"\npost_text\n',
    "broken header.csv": '\ufeffdate,"note\nline two",post_text\r\n1,2,three\r\n',
    "returns.csv": 'post_text\r\n"a\r"\r\nb\r\n"c"\r\n"\r"\n"d\r"',
    "header only.csv": "date,post_text",
    "blank.csv": "\n\r\n",
    "mark only.csv": "\ufeff",
    "empty.csv": "",
}


def assert_read_matches_reference(spark, input_dir, files, fields):
    records = raw_csv.read_records(
        spark, write_files(input_dir, files), fields
    ).collect()
    expected = {
        name: brute_force.read_csv(content, fields) for name, content in files.items()
    }
    assert_same_rows(
        [record[:-1] for record in records if record.rejected_record is None],
        [(name, *row) for name, (rows, _) in expected.items() for row in rows],
    )
    assert_same_rows(
        [
            (record.file_name,)
            for record in records
            if record.rejected_record is not None
        ],
        [
            (name,)
            for name, (_, rejected_count) in expected.items()
            for _ in range(rejected_count)
        ],
    )


@pytest.mark.parametrize(
    ("table_name", "fields", "odd_files"),
    [
        ("sales_csv_files", SALE_FIELDS, SALES_FILES),
        ("post_csv_files", POST_FIELDS, POST_FILES),
    ],
    ids=["sales", "posts"],
)
def test_parsing_matches_python_reference(
    spark, medium_dir, tmp_path, table_name, fields, odd_files
):
    sample_files = dict(
        arrow_to_rows(pq.read_table(f"{medium_dir}/{table_name}.parquet"))
    )
    assert_read_matches_reference(spark, tmp_path, sample_files | odd_files, fields)


def test_unescaped_quote_does_not_consume_subsequent_records(spark, tmp_path):
    files = {
        "inches.csv": 'date,post_text\n1,a 12" pizza\n2,pizza de 12"\n12",next\n4,last\n'
    }
    assert_read_matches_reference(spark, tmp_path, files, POST_FIELDS)


def test_random_files_with_mixed_line_endings_match_python_reference(spark, tmp_path):
    rng = random.Random(1)

    def make_field():
        text = "".join(
            rng.choices(["a", *' ,"\\\n\t\0#\ufeff', "\r\n"], k=rng.randrange(4))
        )
        is_unquoted = (
            rng.random() < 0.8
            and not text.startswith('"')
            and not {",", "\n"} & set(text)
        )
        return text if is_unquoted else '"' + text.replace('"', '""') + '"'

    def make_csv_content():
        lines = [""] * rng.randrange(3) + ["date,post_text"]
        lines += [
            ",".join(make_field() for _ in range(rng.randrange(4))) for _ in range(6)
        ]
        line_endings = rng.choices(["\n", "\r\n"], k=len(lines) - 1) + [
            rng.choice(["", "\n", "\r\n"])
        ]
        return rng.choice(["", "\ufeff"]) + "".join(
            map(str.__add__, lines, line_endings)
        )

    files = {f"{number}.csv": make_csv_content() for number in range(200)}
    assert_read_matches_reference(spark, tmp_path, files, POST_FIELDS)


def test_large_and_small_files_are_parsed_identically(spark, tmp_path):
    records = (
        '1,pizza de 12"\n12",next\n3,"two\r\n\r\n""lines"" '
        + "é" * 499
        + '"\r\n\r\n4,b,\n'
    )
    header = "date,post_text\n"
    files = {"small.csv": header + records, "large.csv": header + records * 34_000}
    input_dir = write_files(tmp_path, files)
    assert (tmp_path / "large.csv").stat().st_size > 32 * 2**20
    records_df = raw_csv.read_records(spark, input_dir, POST_FIELDS)
    counts_df = (
        records_df.groupBy(*POST_FIELDS, "rejected_record")
        .pivot("file_name", list(files))
        .count()
    )
    rows, _ = brute_force.read_csv(files["small.csv"], POST_FIELDS)
    expected = [*((*row, None) for row in rows), ("4", "b", "4,b,")]
    assert_same_rows(counts_df.collect(), [(*row, 1, 34_000) for row in expected])


def test_large_file_is_cast_and_written_in_parallel(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(raw_csv, "SMALL_FILE_BYTES", 1000)
    large_content = '"a\nb",post_text,date\n' + "".join(
        f',"line\n{i}",{i}\n' for i in range(20_000)
    )
    files = {
        "large.csv": large_content,
        "middle.csv": "date\n" + "1\n" * 900,
        "small.csv": "date\n2\n",
    }
    ingested_df = ingest(
        spark, write_files(tmp_path / "in", files), POST_FIELDS, str(tmp_path / "out")
    )
    rows = ingested_df.selectExpr(
        "file_name", *POST_FIELDS, "input_file_name()"
    ).collect()
    expected = [
        (name, *row)
        for name in files
        for row in brute_force.read_csv(files[name], POST_FIELDS)[0]
    ]
    assert_same_rows([row[:-1] for row in rows], expected)
    assert len({row[-1] for row in rows if row.file_name == "large.csv"}) == 4


def test_large_file_is_split_evenly_across_partitions_without_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(raw_csv, "SMALL_FILE_BYTES", 1000)
    content = 'date,post_text\n0,"two\nlines"\n' + '1,"a, ""b"""\n2,12"\n' * 20_000
    records_df = raw_csv.open_files(
        spark, write_files(tmp_path, {"a.csv": content})
    ).records
    partition_sizes = Counter(
        row[0] for row in records_df.selectExpr("spark_partition_id()").collect()
    )
    assert partition_sizes.total() == 40_001 and max(partition_sizes.values()) < 10_100
    assert "Exchange" not in records_df._jdf.queryExecution().executedPlan().toString()


def test_split_reads_match_whole_file_reads(spark, tmp_path, monkeypatch):
    rng = random.Random(2)
    fragments = [*'aé ,,"""\n\n', '""', ',"', "\r\n"]
    files = {
        f"{number}.csv": rng.choice(["", "\ufeff", "\r\n" * 200])
        + rng.choice(
            ["date,post_text\n", 'date,post_text,"' + "note\n" * 100 + '"\r\n']
        )
        + "".join(rng.choices(fragments, k=600))
        for number in range(12)
    }
    files["a b+c%20é[1].csv"] = (
        'date,post_text\n1,"' + "no quote\n\n" * 100 + '"\n\r2,"\n3,x'
    )
    input_dir = write_files(tmp_path, files)
    (tmp_path / "latin.csv").write_bytes(b"date,post_text\n" + b'1,"caf\xe9\n"\n' * 100)
    (tmp_path / "packed.csv.gz").write_bytes(gzip.compress(files["0.csv"].encode(), 0))

    def collect_records(session):
        records = raw_csv.read_records(session, input_dir, POST_FIELDS).collect()
        return [
            record if record.rejected_record is None else record[:1]
            for record in records
        ]

    whole_file_records = collect_records(spark)
    monkeypatch.setattr(raw_csv, "SMALL_FILE_BYTES", 300)
    spark_conf = {
        "spark.sql.shuffle.partitions": 100,
        "spark.sql.files.maxPartitionNum": 4,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 7,
    }
    assert_same_rows(
        collect_records(with_settings(spark, spark_conf)), whole_file_records
    )


def test_header_detection_does_not_read_entire_large_file(spark, tmp_path):
    lines = random.Random(0).randbytes(15_000_000).hex("\n", 2000)
    (tmp_path / "cut off.csv.gz").write_bytes(
        gzip.compress(f"date,x\n{lines}".encode(), 1)[:-999]
    )
    files = raw_csv.open_files(spark, str(tmp_path))
    assert raw_csv.get_column_names(files) == ["date", "x"]
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        files.records.write.format("noop").mode("overwrite").save()


def test_file_is_splittable_when_multiline_is_disabled(spark, tmp_path):
    content = "\ufeff\r\npost_text,date\r\n" + '"a, ""b""",1\r\n12",2\n\n' * 1000
    spark.conf.set("spark.sql.files.maxPartitionBytes", "8000")
    try:
        input_dir = write_files(tmp_path, {"a.csv": content})
        actual = raw_csv.read_records(spark, input_dir, POST_FIELDS, multiline=False)
        actual = actual.selectExpr(*POST_FIELDS, "spark_partition_id()").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len({row[-1] for row in actual}) == 3
    assert_same_rows(
        [row[:-1] for row in actual], brute_force.read_csv(content, POST_FIELDS)[0]
    )


def test_rejected_records_are_quarantined_and_counts_are_logged(
    spark, tmp_path, caplog
):
    input_dir = write_files(
        tmp_path / "in", {"a.csv": "date,post_text\n1,fine\n2,too,many\n"}
    )
    with caplog.at_level("INFO", "menumood"):
        records_df = ingest(spark, input_dir, POST_FIELDS, str(tmp_path / "out"))
    assert raw_csv.accepted(records_df).collect() == [("a.csv", "1", "fine")]
    rejected_df = spark.read.parquet(str(tmp_path / "out" / "status=rejected"))
    assert rejected_df.select("file_name", "rejected_record").collect() == [
        ("a.csv", "2,too,many")
    ]
    assert "Read 1 records" in caplog.text and "Set aside 1 records" in caplog.text


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        raw_csv.read_sales(spark, str(tmp_path / "absent"))


def test_reports_missing_header_columns_per_file(spark, tmp_path):
    headers_df = raw_csv.read_headers(spark, write_files(tmp_path, POST_FILES))
    headerless_files = ["blank.csv", "mark only.csv", "empty.csv"]
    missing_date_rows = [("a b+c%20é[1].csv", "date"), ("returns.csv", "date")]
    assert_same_rows(
        raw_csv.find_missing_columns(headers_df, ["date", "post_text"]).collect(),
        [
            *missing_date_rows,
            *((name, column) for name in headerless_files for column in POST_FIELDS),
        ],
    )
