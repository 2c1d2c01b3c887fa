"""Test that a directory tree of many small files is read once, using few Spark tasks."""

from faultlens.sources.files import read_documents
from tests.support import collect_sorted_rows


def test_many_small_files_are_read_once_by_few_tasks(spark, tmp_path):
    sc = spark.sparkContext
    original_conf = spark.conf.getAll
    files = [tmp_path / str(i) / "note.md" for i in range(40 * sc.defaultParallelism)]
    for file in files:
        file.parent.mkdir()
        file.write_text("first")

    sc.setLocalProperty("spark.jobGroup.id", "many files")
    try:
        documents_df = read_documents(spark, str(tmp_path))
        assert collect_sorted_rows(documents_df, "body") == [("first",)] * len(files)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    tracker = sc.statusTracker()
    jobs = [
        tracker.getJobInfo(job_id) for job_id in tracker.getJobIdsForGroup("many files")
    ]
    num_tasks = sum(
        tracker.getStageInfo(stage_id).numTasks
        for job in jobs
        for stage_id in job.stageIds
    )
    assert 0 < num_tasks <= 5 * sc.defaultParallelism
    assert spark.conf.getAll == original_conf

    for file in files:
        file.write_text("later")
    assert collect_sorted_rows(documents_df, "body") == [("first",)] * len(files)
