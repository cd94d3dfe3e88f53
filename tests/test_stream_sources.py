from __future__ import annotations

from tidymill import streaming
from tidymill.sources.literals import schema_of
from tidymill.tables import TEXT


def test_micro_batch_stages_do_not_launch_one_task_per_file(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for i in range(100):
        (tmp_path / "in" / f"{i}.csv").write_text("a\n1\n")
    job = streaming.UploadIntake(spark, str(tmp_path / "out"), schema_of(a=TEXT))
    query = job.start(
        streaming.stream_file_paths(spark, str(tmp_path / "in"), files_per_batch=50)
    )
    query.awaitTermination()
    tracker = spark.sparkContext.statusTracker()
    job_infos = map(tracker.getJobInfo, tracker.getJobIdsForGroup(query.runId))
    stages = [
        tracker.getStageInfo(stage_id)
        for job_info in job_infos
        for stage_id in job_info.stageIds
    ]
    assert (
        max(stage.numTasks for stage in stages if stage)
        <= spark.sparkContext.defaultParallelism + 1
    )
    assert job.result().count() == 100
