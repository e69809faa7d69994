from curbside import __main__ as command_line


def test_every_job_is_listed(capsys):
    assert command_line.main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"location_counts", "dashboard_batch", "meter_ticket_cells", "export_filtered_tickets"} <= listed


def test_runs_a_job_into_a_new_folder(spark, tables, scratch):
    out = f"{scratch}/codes"
    assert command_line.main(["code_options", tables, "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["option_order", "violation_code"] and written.count() > 0


def test_shows_rows_without_writing(tables, capsys):
    assert command_line.main(["borough_option_labels", tables, "--show", "3"]) == 0
    out = capsys.readouterr().out
    assert "borough_name" in out and "Bronx" in out
