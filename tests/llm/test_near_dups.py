"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from funnelscope.llm import near_dups

SCHEMA = "doc_id long, text string, component_id string, large int"


def _brute_force(docs, words, percent):
    sets = {}
    for doc_id, text, *_ in docs:
        found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(found[i:i + words]) for i in range(max(1, len(found) - words + 1))} if found else set()
    label = {d: d for d in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(label[a], label[b]), min(label[a], label[b])
                label = {d: new if c == old else c for d, c in label.items()}
    return {d: (len(sets[d]), label[d], label[d] == d) for d in sets}


def _corpus():
    """Made-up texts: unrelated ones, copies, and versions with more and more changed words."""
    pick = random.Random(5)
    words = [f"w{i}" for i in range(3000)] + ["É", "ß"]
    docs = []
    for group in range(12):
        base = [pick.choice(words) for _ in range(pick.choice([3, 40, 150]))]
        for version in range(25):
            text = [pick.choice(words) if pick.random() < version / 400 else w for w in base]
            docs.append(" ".join(text))
    docs += [docs[0], docs[30].upper(), None, "", " \n\t", "one", "One", "one two", "w1 " * 5000]
    pick.shuffle(docs)
    return [(i + 7, t, "x", None) for i, t in enumerate(docs)]


@pytest.mark.parametrize("words,percent,group", [(3, 85, 4_000_000), (5, 80, 4_000_000), (3, 85, 1500)])
def test_groups_equal_those_of_all_pairs(spark, words, percent, group):
    docs = _corpus()
    rows = near_dups.near_duplicates(spark.createDataFrame(docs, SCHEMA), shingle_words=words,
                                     percent=percent, group_shingles=group).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == _brute_force(docs, words, percent)
    assert len(rows) == len(docs)


def test_no_link_is_lost_in_a_family_larger_than_a_task(spark):
    """Made-up chains: all texts share most words, and only the next in a chain is similar enough."""
    pick = random.Random(8)
    core, docs = [f"c{i}" for i in range(255)], []
    for chain in range(3):
        tail = [f"t{chain}-{i}" for i in range(70 * 28 + 45)]
        docs += [" ".join(core + tail[at * 28:at * 28 + 45]) for at in range(70)]
    pick.shuffle(docs)
    docs = [(i, t, None, None) for i, t in enumerate(docs)]
    expected = _brute_force(docs, 5, 80)
    assert len({component for _, component, _ in expected.values()}) == 3
    rows = near_dups.near_duplicates(spark.createDataFrame(docs, SCHEMA), group_shingles=12_000).collect()
    assert {r.doc_id: tuple(r)[1:] for r in rows} == expected


def test_odd_rows(spark):
    docs = [(1, "a b c d", None, None), (1, "a b c d", None, None), (None, "a b c d", None, None), (2, "A b  c d", None, None)]
    frame = spark.createDataFrame(docs, SCHEMA)
    rows = near_dups.near_duplicates(frame).collect()
    assert sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in rows) == [
        (0, 0, True), (1, 1, True), (1, 1, True), (2, 1, False)]
    assert near_dups.near_duplicates(frame.where("doc_id = 9")).collect() == []
    kept = near_dups.drop_near_duplicates(frame)
    assert kept.columns == frame.columns and kept.where("doc_id = 2").isEmpty() and kept.count() == 3
