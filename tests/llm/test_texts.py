"""The helpers with which tasks handle texts."""

import pyarrow as pa

from barlake.llm import texts


def test_memory_is_released_once_when_a_grouped_function_is_discarded(monkeypatch):
    releases = []
    monkeypatch.setattr(texts, "release_memory", lambda: releases.append(True))
    tail = texts.with_memory_release(pa.Table.slice, 1)
    for group in ([1, 2, 3], [4]):
        assert tail(pa.table({"n": group}))["n"].to_pylist() == group[1:]
    assert not releases
    del tail
    assert releases == [True]
