"""Exact duplicates against a plain grouping, and the index of live digests under additions and removals."""

import hashlib
import random
from collections import defaultdict

from crashscope.llm import jobs, jobs_sql
from crashscope.llm.exact_dedup import CuckooIndex, exact_duplicates, index_texts, remove_texts, text_digests
from tests.compare import assert_same

SCHEMA = "doc_id long, text string, row int, digest string, copies int, keep_id int"


def made_up(spark, texts):
    return spark.createDataFrame([(i, t, 1, "x", 2, 3) for i, t in texts], SCHEMA)


def squeezed(text):
    return "".join(c for c in text or "" if c not in " \t\n\x0b\x0c\r")


def test_groups_match_a_plain_grouping(spark):
    draw = random.Random(1)
    texts = [(i, draw.choice(["a b", "ab", " a\tb ", "é", None, "", " \n", "a b", "x" * 300_000, f"own {i}"])) for i in range(400)]
    groups = defaultdict(list)
    for i, t in texts:
        groups[squeezed(t)].append((-len(t or ""), i))
    for entries_per_task in (5, 1000):
        rows = exact_duplicates(made_up(spark, texts), entries_per_task=entries_per_task).collect()
        assert len(rows) == len(texts)
        by_id = dict(texts)
        for r in rows:
            group = groups[squeezed(by_id[r.doc_id])]
            assert (r.keep_id, r.group_size, r.kept) == (min(group)[1], len(group), r.doc_id == min(group)[1])
            assert bytes(r.digest) == hashlib.sha256(squeezed(by_id[r.doc_id]).encode()).digest()


def test_one_of_rows_that_agree_in_all_is_kept(spark):
    docs = made_up(spark, [(1, "same"), (1, "same"), (None, "same "), (None, "lone")])
    rows = exact_duplicates(docs).collect()
    assert sorted((r.keep_id is None, r.group_size, r.kept) for r in rows) == [(True, 1, True), (True, 3, False), (True, 3, False), (True, 3, True)]
    assert exact_duplicates(docs.limit(0)).count() == 0


def test_index_grows_and_shrinks_with_batches(spark):
    first = text_digests(made_up(spark, [(5, "a"), (6, "b"), (7, "b")]))
    second = text_digests(made_up(spark, [(1, "b"), (2, "c"), (3, "a ")]))

    def held(index):
        return sorted((r.doc_id, r.copies) for r in index.collect())

    both = index_texts(second, index_texts(first))
    assert held(both) == [(1, 3), (2, 1), (3, 2)]
    left = remove_texts(both, text_digests(made_up(spark, [(9, " b "), (9, "b"), (9, "never seen")])))
    assert held(left) == [(2, 1), (3, 2)]
    assert held(index_texts(first, left)) == [(2, 1), (3, 3), (6, 2)]


def test_filter_agrees_with_a_dictionary():
    draw = random.Random(7)
    # Few distinct beginnings, so many marks and buckets collide.
    digests = [bytes([0, draw.randrange(3), *[0] * 7, draw.randrange(16)]) + draw.randbytes(22) for _ in range(60)]
    digests += [draw.randbytes(32) for _ in range(3000)]
    index, plain = CuckooIndex(1), {}
    for _ in range(20_000):
        digest, rank = draw.choice(digests), (draw.randrange(99),)
        if draw.random() < 0.3:
            index.remove(digest)
            plain.pop(digest, None)
        else:
            index.add(digest, 2, rank)
            copies, best = plain.get(digest, (0, rank))
            plain[digest] = copies + 2, min(best, rank)
        assert (digest in index) == (digest in plain)
    assert {d: (n, b) for d, n, b in index.live()} == plain


def test_equal_documents_match_sql(spark, sf0001):
    assert_same(jobs.equal_documents(spark, sf0001), sf0001, jobs_sql.EQUAL_DOCUMENTS)
