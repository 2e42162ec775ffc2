"""Files cut anywhere give the same lines and the same log records."""

import random

from pyspark.sql import functions as F

from tabvote.plans import feed_jobs, log_jobs
from tabvote.sources.text_lines import numbered_lines, read_text

# A made-up log: metrics before the first header, repeated keys, other line ends, non-ASCII names.
LOG = ("noise\nAccuracy: 0.5\nClassifier: Äste\r\nAccuracy: 0.7\nAccuracy: 0.8\nNote: a: b\n\nTraining Time: 3.5s\n"
       "Classifier:\nClassifier: SVM: x\nMemory Usage: 12MB\nPrecision: nan\nother: 4\nF1 Score: n/a")


def write_cut(folder, content: bytes, places):
    folder.mkdir(parents=True)
    ends = [0, *sorted(places), len(content)]
    for k, (a, b) in enumerate(zip(ends, ends[1:])):
        (folder / f"part-{k:05d}").write_bytes(content[a:b])


def test_positions_do_not_depend_on_blocks_or_parts(spark, tmp_path):
    rng = random.Random(4)
    texts = ["", "a", "é" * 3, "x\r", " ", "long " * 9]
    for case, end in enumerate(["\n", "", "\n\n", "é"]):
        content = "\n".join(rng.choice(texts) for _ in range(150)) + end
        want = content.removesuffix("\n").split("\n")
        data = content.encode()
        write_cut(tmp_path / str(case), data, [rng.randrange(len(data)) for _ in range(6 * case)])
        spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
        try:
            got = numbered_lines(read_text(spark, str(tmp_path / str(case))), F.lit("one")).collect()
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
        assert [(r.position, r.line) for r in sorted(got, key=lambda r: r.position)] == list(enumerate(want, 1))


def test_log_records_do_not_depend_on_cuts(spark, tmp_path):
    rng, data = random.Random(8), LOG.encode()
    for case in range(4):
        write_cut(tmp_path / str(case), data, [rng.randrange(len(data)) for _ in range(case * 4)])
        got = sorted(log_jobs.log_file_report(spark, str(tmp_path / str(case))).collect(), key=lambda r: r.record_no)
        assert [(r.record_no, r.classifier, r.accuracy, r.training_time, r.memory_usage) for r in got] == [
            (0, None, 0.5, None, None), (1, "Äste", 0.8, 3.5, None), (2, None, None, None, None), (3, "SVM", None, None, 12.0)]
        assert got[3].precision != got[3].precision and got[3].f1_score is None
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "log").write_text("no metrics: here\n")
    assert log_jobs.log_file_report(spark, str(tmp_path / "empty")).collect() == []


def test_landed_files(spark, tmp_path):
    folder = tmp_path / "landing" / "leaf" / "2026"
    folder.mkdir(parents=True)
    (folder / "a.csv").write_text("1,2,oak\n\n1,x,oak\n3,4,elm\r\n5,oak\n1,2,Oak\n")
    names = spark.createDataFrame([("leaf", 2, ["elm", "oak"])], "dataset string, n_features int, class_names array<string>")
    got = feed_jobs.load_landed_files(spark, str(folder), names, out_dir=str(tmp_path / "out")).collect()
    assert sorted((r.position, r.dataset, r.features, r.label) for r in got) == [(1, "leaf", [1.0, 2.0], 1), (4, "leaf", [3.0, 4.0], 0)]
    bad = spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    assert sorted((r.position, r.reason) for r in bad) == [(3, "malformed_number"), (5, "too_few_fields")]
