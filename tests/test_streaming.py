"""Test that streaming jobs match batch results regardless of micro-batch boundaries or restarts."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from menumood.operators.grouping import aggregate_by
from menumood.operators.performance import kpis
from menumood.plans.dataset import Dataset
from menumood.schemas import SALE_FIELDS
from menumood.streaming import batches, enrichment, file_audit, totals
from tests.samples import write_files
from tests.support import assert_same_rows, measured


@pytest.fixture
def data(spark, odd_dir):
    return Dataset(spark, odd_dir)


@pytest.fixture(params=[0, 20_000], ids=["small", "large"])
def any_lexicon(request, spark, lexicon):
    """Return the lexicon, either as is or padded with synthetic terms that match no post."""
    return lexicon.union(
        spark.range(request.param).selectExpr("'term' || id", "'polar'", "0.5D")
    )


@pytest.fixture
def stream(spark, odd_dir, tmp_path):
    """Return a factory that streams a table in a given number of micro-batches."""

    def open_stream(table_name, num_batches):
        arrow_table = pq.read_table(f"{odd_dir}/{table_name}.parquet")
        source_dir = tmp_path / table_name
        source_dir.mkdir()
        for part in range(num_batches):
            pq.write_table(
                arrow_table[part::num_batches], source_dir / f"{part}.parquet"
            )
        return batches.read_stream(
            spark, str(source_dir), table_name, files_per_batch=1
        )

    return open_stream


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def run_with_a_stop(monkeypatch):
    """Return a runner that fails a job between its second batch's write and commit, then restarts it."""

    def run(start_job):
        original_start = batches.start

        def start_with_failure(stream_df, write_batch, *args):
            def write_then_fail(batch_df, batch_id):
                write_batch(batch_df, batch_id)
                if batch_id == 1:
                    raise RuntimeError("stopped on purpose")

            return original_start(stream_df, write_then_fail, *args)

        with monkeypatch.context() as patch:
            for module in (batches, enrichment, file_audit):
                patch.setattr(module, "start", start_with_failure)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                start_job().awaitTermination()
        start_job().awaitTermination()

    return run


@pytest.mark.parametrize("subfolder, date", [("", None), ("date=soon", "soon")])
def test_special_characters_in_file_names_do_not_duplicate_rows(
    spark, tmp_path, output, subfolder, date
):
    names = ("a", "b [1]", "c {2}")
    landing_dir = tmp_path / "landing"
    collected_rows = []
    (landing_dir / subfolder).mkdir(parents=True)
    for name in names:
        pq.write_table(
            pa.table({"post_text": [name]}), landing_dir / subfolder / f"{name}.parquet"
        )
    posts_df = batches.read_stream(spark, str(landing_dir), "social_posts").select(
        "post_text", "date"
    )
    query = batches.start(
        posts_df,
        lambda batch_df, _: collected_rows.extend(batch_df.collect()),
        output,
        None,
    )
    query.awaitTermination()
    assert sorted(collected_rows) == [(name, date) for name in names]


def test_daily_social(spark, data, stream, any_lexicon, output, run_with_a_stop):
    posts_df = stream("social_posts", 3)
    run_with_a_stop(lambda: totals.start_daily_social(posts_df, any_lexicon, output))
    assert_same_rows(
        totals.read_totals(spark, output).collect(), data.social().collect()
    )


def test_daily_metrics_from_two_streams(
    spark, data, stream, any_lexicon, output, run_with_a_stop
):
    sales_df = stream("menu_sales", 2)
    posts_df = stream("social_posts", 3)
    run_with_a_stop(
        lambda: totals.start_daily_metrics(sales_df, posts_df, any_lexicon, output)
    )
    expected_df = data.daily().drop("records")
    assert_same_rows(totals.read_totals(spark, output).collect(), expected_df.collect())


def test_restaurant_kpis(spark, data, stream, output, run_with_a_stop):
    sales_df = stream("menu_sales", 3)
    run_with_a_stop(lambda: totals.start_restaurant_kpis(sales_df, output))
    assert "RocksDB" in Path(output, "progress", "offsets", "2").read_text()
    with pytest.raises(ValueError, match="has 4 buckets"):
        totals.start_restaurant_kpis(sales_df, output, buckets=64)
    enriched_df = data.enriched().filter("restaurant_id IS NOT NULL")
    date_ranges_df = aggregate_by(
        enriched_df, ["restaurant_id"], "min(date)", "max(date)"
    )
    expected_df = (
        kpis(enriched_df, ["restaurant_id"])
        .drop("avg_sentiment")
        .join(date_ranges_df, "restaurant_id")
    )
    assert_same_rows(totals.read_totals(spark, output).collect(), expected_df.collect())


def test_enrichment(spark, data, stream, output, run_with_a_stop, caplog):
    sales_df = stream("menu_sales", 3)
    run_with_a_stop(
        lambda: enrichment.start_enrichment(sales_df, data.social(), output)
    )
    stored_df = enrichment.read_streamed_sales(spark, output)
    assert_same_rows(stored_df.collect(), data.enriched().collect())
    assert caplog.text.count("null cells") == 4


def test_each_landing_file_is_audited_exactly_once(
    spark, tmp_path, output, run_with_a_stop
):
    # Synthetic files: valid, duplicate, malformed, header-only and empty.
    header = ",".join(SALE_FIELDS)
    valid_csv = f"{header}\n2024-01-01,1,Cafe,Tea,Lunch,fog,True,2.5,3\n"
    malformed_csv = "date,quantity_sold\nsoon,1\n2024-01-01,x\n1,2,3\n"
    files = {
        "a.csv": valid_csv,
        "again [1]+.csv": valid_csv,
        "b.csv": malformed_csv,
        "c.csv": header,
    }
    landing_dir = write_files(tmp_path / "landing", files | {"d.csv": ""})
    for mtime, name in enumerate([*files, "d.csv"]):
        os.utime(f"{landing_dir}/{name}", (mtime, mtime))

    def start_job():
        return file_audit.start_file_audit(
            spark, landing_dir, output, files_per_batch=2
        )

    run_with_a_stop(start_job)
    write_files(tmp_path / "landing", {"later.csv": ""})
    start_job().awaitTermination()
    assert sorted(file_audit.read_file_audit(spark, output).collect()) == [
        ("a.csv", 1, 0, 0, 0, True),
        ("again [1]+.csv", 1, 0, 0, 0, True),
        ("b.csv", 2, 1, 1, 15, False),
        *((name, 0, 0, 0, 0, True) for name in ("c.csv", "d.csv", "later.csv")),
    ]
    status_counts_df = spark.read.parquet(f"{output}/records").groupBy("status").count()
    assert dict(status_counts_df.collect()) == {"accepted": 4, "rejected": 1}


def test_file_populated_later_has_one_up_to_date_audit_row(spark, tmp_path, output):
    # Simulate a writer that creates an empty file and populates it later.
    populated_csv = "date,quantity_sold\n2024-01-01,1\n2024-01-02,2\n1,2,3\n"
    audits = []
    for content in ("", populated_csv, populated_csv):
        landing_dir = write_files(tmp_path / "landing", {"slow [1] %41.csv": content})
        file_audit.start_file_audit(spark, landing_dir, output).awaitTermination()
        audits.append(
            [row[1:] for row in file_audit.read_file_audit(spark, output).collect()]
        )
    assert audits == [
        [(0, 0, 0, 0, True)],
        [(2, 1, 0, 14, False)],
        [(2, 1, 0, 14, False)],
    ]
    assert spark.read.parquet(f"{output}/records").count() == 3


def get_audited_and_stored_counts(spark, output_dir):
    """Return per-file record counts from the audit (accepted records) and from the stored table."""
    audit_df = file_audit.read_file_audit(spark, output_dir).select(
        "file_name", "records"
    )
    stored_df = spark.read.parquet(f"{output_dir}/records").groupBy("file_name").count()
    return dict(audit_df.collect()), dict(stored_df.collect())


def test_files_modified_during_batch_are_ingested_exactly_once(
    spark, tmp_path, output, monkeypatch
):
    # Synthetic files: one is populated just after the stream skips it, and another arrives mid-batch.
    sale_csv = "date,quantity_sold\n2024-01-01,1\n"
    landing_dir = write_files(tmp_path / "landing", {"first.csv": sale_csv})
    original_start = file_audit.start

    def start_with_concurrent_writer(stream_df, write_batch, *args):
        def modify_files_then_write(batch_df, batch_id):
            write_files(
                tmp_path / "landing", {"slow.csv": sale_csv, "new.csv": sale_csv}
            )
            write_batch(batch_df, batch_id)

        write_files(tmp_path / "landing", {"slow.csv": ""})
        return original_start(stream_df, modify_files_then_write, *args)

    with monkeypatch.context() as patch:
        patch.setattr(file_audit, "start", start_with_concurrent_writer)
        file_audit.start_file_audit(spark, landing_dir, output).awaitTermination()
    expected_counts = {"first.csv": 1, "slow.csv": 1, "new.csv": 1}
    assert get_audited_and_stored_counts(spark, output) == (
        expected_counts,
        expected_counts,
    )
    file_audit.start_file_audit(spark, landing_dir, output).awaitTermination()
    assert get_audited_and_stored_counts(spark, output) == (
        expected_counts,
        expected_counts,
    )


def test_failure_while_reingesting_files_does_not_duplicate_records(
    spark, tmp_path, output, monkeypatch
):
    # Populate more of the empty synthetic files at once than fit in a single batch.
    names = ("a.csv", "b.csv", "c.csv")
    sale_csv = "date,quantity_sold\n2024-01-01,1\n"
    landing_dir = write_files(tmp_path / "landing", dict.fromkeys(names, ""))
    file_audit.start_file_audit(spark, landing_dir, output).awaitTermination()
    write_files(tmp_path / "landing", dict.fromkeys(names, sale_csv))
    original_ingest = file_audit.ingest
    batch_sizes = []

    def ingest_and_fail_once(spark, paths, *args):
        records = original_ingest(spark, paths, *args)
        batch_sizes.append(len(paths))
        if len(batch_sizes) == 1:
            raise RuntimeError("stopped on purpose")
        return records

    monkeypatch.setattr(file_audit, "ingest", ingest_and_fail_once)
    with pytest.raises(RuntimeError, match="stopped on purpose"):
        file_audit.start_file_audit(spark, landing_dir, output, files_per_batch=2)
    file_audit.start_file_audit(
        spark, landing_dir, output, files_per_batch=2
    ).awaitTermination()
    expected_counts = dict.fromkeys(names, 1)
    assert batch_sizes == [2, 2, 1]
    assert get_audited_and_stored_counts(spark, output) == (
        expected_counts,
        expected_counts,
    )


def test_audit_does_not_launch_one_task_per_file(spark, tmp_path, output):
    # Synthetic files with one sale each.
    names = [f"{n}.csv" for n in range(400)]
    sale_csv = "date,quantity_sold\n2024-01-01,1\n"
    landing_dir = write_files(tmp_path / "landing", dict.fromkeys(names, sale_csv))
    with measured(spark) as metrics:
        query = file_audit.start_file_audit(spark, landing_dir, output)
        assert query.id in [active_query.id for active_query in spark.streams.active]
        query.awaitTermination()
    expected_counts = dict.fromkeys(names, 1)
    assert get_audited_and_stored_counts(spark, output) == (
        expected_counts,
        expected_counts,
    )
    assert 0 < metrics["tasks"] < len(names) / 2
