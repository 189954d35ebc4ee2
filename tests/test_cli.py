"""Command-line runner: job discovery and argument handling."""

from __future__ import annotations

from repayscore.__main__ import jobs, main


def test_jobs_are_discovered():
    found = jobs()
    for name in ("penalty_report", "customer_scorecard", "ingest_loan_files", "late_risk_model", "streaming_penalty_report"):
        assert name in found
    assert not any(name.startswith("_") for name in found)


def test_usage(capsys):
    assert main(["--list"]) == 0
    assert "penalty_report" in capsys.readouterr().out
    assert main(["no_such_job", "in", "out"]) == 2


def test_a_configured_master_is_used(monkeypatch):
    from repayscore import session

    chosen = []
    monkeypatch.setattr(session, "local_session", lambda app: chosen.append(app))
    monkeypatch.setattr(session.SparkSession, "getActiveSession", staticmethod(lambda: None))
    for master, local in (("spark.master", []), ("spark.other", ["job"])):
        monkeypatch.setattr(session.SparkConf, "contains", lambda self, key, master=master: key == master)
        session.job_session("job")
        assert chosen == local
