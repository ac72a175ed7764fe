"""Check the cuckoo filter and digest index against reference results built from Python sets and dicts."""

import hashlib
import random
from collections import Counter, defaultdict

from cytoloom.llm import exact_dedup
from cytoloom.llm.cuckoo import CuckooFilter
from cytoloom.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_multiset,
    documents,
    generate_text,
    words_of,
)


def digest(text):
    return hashlib.sha256("".join(words_of(text)).encode()).digest()


def make_numbered_documents(spark, doc_ids):
    return documents(spark, [(doc_id, f"text {doc_id}") for doc_id in doc_ids])


def test_cuckoo_filter_has_no_false_negatives_and_few_false_positives_after_deletes():
    keys = [digest(str(i)) for i in range(40_000)]
    cuckoo_filter = CuckooFilter.holding(keys[:20_000])
    assert all(map(cuckoo_filter.remove, keys[:10_000]))
    cuckoo_filter = CuckooFilter(bytes(cuckoo_filter))
    assert all(key in cuckoo_filter for key in keys[10_000:20_000])
    assert sum(key in cuckoo_filter for key in keys[:10_000] + keys[20_000:]) < 10


def test_cuckoo_filter_overflows_only_near_capacity():
    cuckoo_filter = CuckooFilter(bytes(2 * 4096))
    assert (
        0.9 * 4096
        < next(i for i in range(5000) if not cuckoo_filter.add(digest(str(i))))
        <= 4096
    )


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rng = random.Random(0)
    long_text = generate_text(rng, 300_000)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        long_text,
        f"{long_text}\n",
        f"{long_text}!",
        "ééé a",
        "éééa  ",
        *["hot"] * 2000,
    ]
    texts += [
        rng.choice(["", " ", "\t\n"]).join(str(rng.randrange(3000)))
        for _ in range(6000)
    ]
    rng.shuffle(texts)
    rows = [
        *enumerate(texts),
        (-1, "twice"),
        (-1, "twice"),
        (None, "twice"),
        (None, "no id"),
        (None, "no id"),
    ]
    groups, expected = defaultdict(list), Counter()
    for doc_id, text in rows:
        groups[digest(text).hex()].append(
            (-len(text or ""), doc_id is None, doc_id or 0, doc_id)
        )
    for hex_digest, members in groups.items():
        ids = [member[-1] for member in sorted(members, key=lambda member: member[:3])]
        expected.update(
            (doc_id, ids[0], len(ids), rank == 0, hex_digest)
            for rank, doc_id in enumerate(ids)
        )

    docs = documents(spark, rows)
    assert (
        collect_multiset(DigestIndex(spark).insert(docs).drop("text_hash")) == expected
    )
    deduplicated = drop_exact_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_multiset(deduplicated, "doc_id") == Counter(
        row[:1] for row in expected if row[3]
    )


def test_index_supports_inserts_and_deletes_across_resizes(
    spark, tmp_path, monkeypatch
):
    def get_filter_bytes():
        return index.store.read("filters").selectExpr("sum(length(slots))").first()[0]

    def get_indexed_ids():
        return {
            row.doc_id
            for row in index.lookup(
                make_numbered_documents(spark, range(60_000))
            ).collect()
        }

    index = DigestIndex(spark, str(tmp_path))
    index.insert(make_numbered_documents(spark, range(20)))
    initial_bytes = get_filter_bytes()
    insert_result = DigestIndex(spark, str(tmp_path)).insert(
        make_numbered_documents(spark, range(10, 3000))
    )
    assert collect_multiset(
        insert_result.filter("NOT kept"), "doc_id", "group_size"
    ) == Counter((doc_id, 2) for doc_id in range(10, 20))
    assert get_filter_bytes() > 10 * initial_bytes

    index.delete(make_numbered_documents(spark, [*range(0, 3000, 3), 9999]))
    # This many lookups cause false positives in the filters, which must be ruled out against the stored content.
    assert get_indexed_ids() == {doc_id for doc_id in range(3000) if doc_id % 3}

    monkeypatch.setattr(exact_dedup, "_KEYS_PER_SHARD", 100)
    reinsert_result = index.insert(
        documents(spark, [(-1, "text 0"), (-2, "text     1")])
    )
    assert collect_multiset(reinsert_result, "doc_id", "keep_id", "kept") == Counter(
        [(-1, -1, True), (-2, 1, False)]
    )
    assert index.store.snapshot().notes == {"keys": 2001, "shards": 80}
    assert get_indexed_ids() == {0} | {doc_id for doc_id in range(3000) if doc_id % 3}


def test_handles_empty_input_and_empty_index(spark):
    index = DigestIndex(spark)
    empty_docs = documents(spark, [])
    index.delete(make_numbered_documents(spark, [1]))
    assert (
        index.lookup(make_numbered_documents(spark, [1])).isEmpty()
        and index.insert(empty_docs).isEmpty()
    )
    assert index.insert(make_numbered_documents(spark, [1])).first().kept
