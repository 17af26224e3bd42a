"""Text logs: times only in their own format, codes to the letter."""

from __future__ import annotations

import datetime as dt

import pytest

from wearcast.sources.text_logs import TEXT_LAYOUT, TextLog, import_text_logs

# Made up for the test: codes with everything that a text layout may trip over.
CODES = [None, "", " ", " a ", '"', 'a"b', "a\nb", "a\r\nb", "é😀,x", "\\", '\\"', "null", "a,b", "\t"]
LATE = "2023-12-31T18:05:09"


def test_codes_and_times_survive(spark, tmp_path):
    rows = [(k, "03/02/2023 01:00:00", code) for k, code in enumerate(CODES)] + [(0, "03/02/2023 01:00:00", None), (90, LATE, "x"), (91, None, "x"), (92, "31/12/2023 01:00:00", "x")]
    logs = {}
    for name, habit in (("days first", "dd/MM/yyyy HH:mm:ss"), ("months first", "MM/dd/yyyy HH:mm:ss")):
        path = str(tmp_path / name.replace(" ", "_"))
        spark.createDataFrame(rows, "machineID long, datetime string, what string").write.options(**TEXT_LAYOUT).csv(path)
        logs[name] = TextLog(path, "what", habit)
    found = import_text_logs(spark, logs).collect()
    for name, early, late in (("days first", dt.datetime(2023, 2, 3, 1), dt.datetime(2023, 12, 31, 1)), ("months first", dt.datetime(2023, 3, 2, 1), None)):
        stated = {"03/02/2023 01:00:00": early, "31/12/2023 01:00:00": late}
        expected = [(name, m, text, stated.get(text), code) for m, text, code in rows]
        assert sorted((tuple(r) for r in found if r.source == name), key=repr) == sorted(expected, key=repr)
    with pytest.raises(Exception, match="time doesn't fit"):
        import_text_logs(spark, logs, strict=True).collect()
