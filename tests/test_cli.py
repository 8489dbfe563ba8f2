from kestrel.__main__ import jobs, main


def test_every_job_is_listed():
    names = jobs()
    assert {"top_products", "word_statistics_report", "silhouette_sweep", "load_review_feed"} <= set(names)
    assert all(fn.__doc__ for fn in names.values())


def test_runs_a_job(spark, sf001, capsys):
    assert main(["document_count", sf001]) == 0
    assert "n_documents" in capsys.readouterr().out
