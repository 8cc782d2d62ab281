"""Physical plans stay on the JVM, prune columns at the scan and avoid Cartesian products."""

import contextlib
import io
import os

import pytest

from covisit.plans import serving_jobs, similarity_jobs, topic_jobs


def plan_text(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("job", [
    similarity_jobs.top_similar_pairs, similarity_jobs.similar_documents,
    serving_jobs.serve_similar_requests, topic_jobs.rejected_view_messages,
])
def test_plans_are_jvm_only(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                 "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_scan_reads_only_needed_columns(spark, data_root):
    df = similarity_jobs.top_similar_pairs(spark, os.path.join(data_root, "sf0.001"))
    plan = plan_text(df)
    schemas = [line for line in plan.splitlines() if line.startswith("ReadSchema:")]
    assert schemas and all("batch_id" not in line for line in schemas)
