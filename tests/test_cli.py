from threadline.__main__ import job_names, main


def test_list_names_every_job(capsys):
    main(["list"])
    printed = capsys.readouterr().out.split()
    assert printed == job_names()
    assert {"run_daily", "posts_per_community", "stream_land_raw"} <= set(printed)
    assert "latest_run_date" not in printed


def test_a_job_writes_its_result(spark, scratch):
    from tests.compare import data_dir
    main(["top_title_words", data_dir("sf0.001"), "--out", f"{scratch}/out", "--format", "json"])
    assert [r["rank"] for r in spark.read.json(f"{scratch}/out").orderBy("rank").collect()] == list(range(1, 16))
