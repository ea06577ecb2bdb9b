"""The command-line runner writes a job's result."""

from __future__ import annotations

from alertscope.__main__ import job_names, main
from alertscope.plans import jobs
from alertscope.session import SCALE_SETTINGS
from tests.conftest import AS_OF, data_dir, rows_of


def test_cli_writes_a_job_result(spark, tmp_path):
    assert {"kpis", "attacks_by_type", "dashboard_refresh"} <= set(job_names())
    saved = {k: spark.conf.get(k, None) for k in SCALE_SETTINGS}
    try:
        out = str(tmp_path / "kpis")
        main(["kpis", data_dir("sf0.001"), "--as-of", AS_OF, "--output", out, "--format", "json"])
        written = spark.read.schema("total_alertas bigint, ultimas_24h bigint, nivel_riesgo string, "
                                    "clientes_afectados bigint").json(out)
        assert rows_of(written) == rows_of(jobs.kpis(spark, data_dir("sf0.001"), AS_OF))
    finally:
        for k, v in saved.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
