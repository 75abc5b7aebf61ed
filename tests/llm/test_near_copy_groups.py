"""How groups of near copies are narrowed down before whole sets are moved and compared."""

import numpy as np
import pytest

from tideline.llm import jaccard
from tideline.llm.few_documents import join_few, leave_out


@pytest.mark.parametrize("percent", [80, 90])
@pytest.mark.parametrize("size", [3, 60, 500, 1023])
def test_sketches_keep_links_and_part_unlike_sets(percent, size):
    """Random numbers stand for shingles. Every second set is made from the one before, as far apart as linked sets can be."""
    rng = np.random.default_rng(size)
    sets = []
    for _ in range(40):
        one = rng.integers(0, 1 << 63, size, np.uint64)
        more = rng.integers(0, 1 << 63, size * (100 - percent) // percent, np.uint64)
        sets += [np.sort(one), np.sort(np.append(one, more))]
    at = np.append(0, np.cumsum([len(x) for x in sets]))
    packed = jaccard.sketches(np.concatenate(sets), at).to_pylist()
    group = np.arange(len(sets))
    for one, others in jaccard.resembling(np.diff(at), packed, percent):
        for other in others:
            group[group == group[other]] = group[one]
    assert (group[::2] == group[1::2]).all()
    if size > 100:
        assert len(np.unique(group)) == 40


def test_few_documents_are_found_by_id(spark):
    docs = spark.createDataFrame([(i, f"text {i}") for i in [None, -5, *range(5000), 7]], "doc_id long, text string")
    few = spark.createDataFrame([(i, i + 1) for i in (-5, 7, 4999, 123456)], "doc_id long, more long")
    assert sorted(tuple(r) for r in join_few(docs, few).collect()) == [(-5, "text -5", -4), (7, "text 7", 8), (7, "text 7", 8), (4999, "text 4999", 5000)]
    left = [r["doc_id"] for r in leave_out(docs, few.select("doc_id")).collect()]
    assert len(left) == 4999 and None in left and not {-5, 7, 4999} & set(left)
    assert leave_out(docs, few.select("doc_id").limit(0)).count() == 5003
