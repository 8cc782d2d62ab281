"""Near-duplicates, repeated strings and benchmark leaks against brute force, on made-up texts."""

import random

import numpy as np

from covisit.llm import components, decontaminate, repeated_text, simhash

DOCS = "doc_id BIGINT, text STRING, fp STRING, digest INT"


def words(seed, n):
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 7))) for _ in range(n))


def corpus():
    long = words(1, 400)
    near = "\t" + long.upper().replace(" ", "\n ")
    return [(1, long), (2, near), (3, long), (4, None), (5, ""), (6, "Two words"), (7, words(2, 300)),
            (8, words(3, 90) + " " + words(2, 300)[50:900]), (9, "ab" * 700), (None, words(4, 80)), (7, words(2, 300))]


def docs(spark, rows=None):
    return spark.createDataFrame([(*r, "x", 1) for r in (corpus() if rows is None else rows)], DOCS)


def test_all_close_fingerprints_are_connected(spark):
    pick = random.Random(2)
    base = [pick.getrandbits(64) for _ in range(40)]
    prints = set(base)
    for value in base[:20]:  # chains of neighbours, and pairs just too far apart
        for flips in (4, 4, 5, 2):
            for bit in pick.sample(range(64), flips):
                value ^= 1 << bit
            prints.add(value)
    prints |= {base[0] ^ (1 << i) ^ (1 << j) for i in range(14) for j in range(i)}  # a crowd
    values = np.array(sorted(prints), np.uint64)
    group = list(range(len(values)))
    for i in range(len(values)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= 4):
            a, b = group[i], group[j]
            group = [min(a, b) if g in (a, b) else g for g in group]
    table = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fp BIGINT")
    links = simhash.linked_fingerprints(table, 4, block_rows=8)
    found = {r.node: r.component for r in components.connected_components(links).collect()}
    label = [found.get(int(v), int(v)) for v in values.view(np.int64)]
    assert len(set(zip(group, label, strict=True))) == len(set(group)) == len(set(label))


def test_one_document_of_each_group_stays(spark):
    groups = {(r.doc_id, r.component_id) for r in simhash.near_duplicate_groups(docs(spark)).collect()}
    assert {(1, 1), (2, 1), (3, 1), (4, 4), (5, 4), (6, 6), (7, 7), (None, None)} <= groups
    kept = simhash.drop_near_duplicates(docs(spark))
    assert kept.columns == ["doc_id", "text", "fp", "digest"]
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 4, 6, 7, 8, 9]
    assert simhash.drop_near_duplicates(docs(spark, [])).count() == 0


def test_columns_of_any_name_stay(spark):
    names = ["_leak", "_digest", "_kept_id", "__kept_digest"]
    rows = [(1, words(1, 60), *"abcd"), (2, words(1, 60), *"efgh"), (3, ITEM, *"ijkl")]
    table = spark.createDataFrame(rows, ["doc_id", "text", *names])
    items = spark.createDataFrame([(1, ITEM)], "item_id BIGINT, text STRING")
    assert sorted(tuple(r) for r in simhash.drop_near_duplicates(table).collect()) == [rows[0], rows[2]]
    assert sorted(tuple(r) for r in decontaminate.drop_contaminated(table, items).collect()) == rows[:2]


def brute_force(rows):
    texts = [(t or "").encode() for _, t in rows]
    seen = {}
    for text in texts:
        for at in range(len(text) - 399):
            seen[text[at:at + 400]] = seen.get(text[at:at + 400], 0) + 1
    for text in texts:
        gone = np.zeros(len(text), bool)
        for at in range(len(text) - 399):
            if seen[text[at:at + 400]] > 1:
                gone[at:at + 400] = True
        yield text, bytes(np.frombuffer(text, np.uint8)[~gone])


def test_repeated_strings_are_removed(spark):
    rows = corpus() + [(20, "é" * 150 + words(1, 400)[7:500] + "tail"), (21, words(9, 60)[:399]), (22, words(9, 60)[:399])]
    rows += [(30 + i, words(12, 120)) for i in range(9)]
    want = {text: kept for text, kept in brute_force(rows) if text != kept}
    for batches in (1, 4):
        cuts = repeated_text.remove_repeats(docs(spark, rows), batches).collect()
        assert sorted(bytes(r.kept) for r in cuts) == sorted(want.values())
    assert repeated_text.remove_repeats(docs(spark, [])).count() == 0


ITEM = "When does the train leave if Anna walks 12 km to the old station and then waits for 3 hours there?"


def test_leaks_are_found_with_other_numbers_and_names(spark):
    changed = ITEM.replace("Anna", "Peter").replace("12", "7").replace("3", "55")
    rows = [(1, words(1, 50) + ". " + ITEM + " " + words(2, 50)), (2, changed), (3, words(3, 300)), (4, None), (5, ""),
            (6, " ".join(ITEM.split()[:6]) + " " + words(4, 90)), (None, ITEM), (1, ITEM)]
    items = spark.createDataFrame([(1, ITEM), (2, None), (3, "Too short")], "item_id BIGINT, text STRING")
    kept = decontaminate.drop_contaminated(docs(spark, rows), items)
    assert sorted(r.doc_id for r in kept.collect()) == [3, 4, 5, 6]
    assert decontaminate.drop_contaminated(docs(spark, []), items).count() == 0


def test_slots_must_map_one_to_one(spark):
    item = "Give 5 red apples to Tom and then give 5 green pears to Ann before 8 in the morning"
    items = spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING")
    other = item.replace("give 5 green", "give 6 green").replace("before 8", "before 5")
    found = decontaminate.contaminated_texts(docs(spark, [(1, item.replace("5", "9")), (2, other)]), items)
    assert found.count() == 1


def test_recurring_numbers_may_change_apart(spark):
    item = "Give 3 red apples to Tom and then give 3 green pears to Ann before 5 in the morning"
    items = spark.createDataFrame([(1, item)], "item_id BIGINT, text STRING")
    apart = item.replace("3 red", "4 red").replace("3 green", "7 green").replace("5 in", "9 in")
    merged = item.replace("5 in", "3 in")
    found = decontaminate.contaminated_texts(docs(spark, [(1, apart), (2, merged)]), items)
    assert [r.coverage for r in found.collect()] == [1.0, 1.0]


def test_items_of_numbers_and_names_are_found_as_they_are(spark):
    items = spark.createDataFrame([(1, "What is 12 + 7 * 30?"), (2, "Is 7 prime?"), (3, "Why?"), (4, "?")],
                                  "item_id BIGINT, text STRING")
    rows = [(1, words(1, 30) + ". What is 12 + 7 * 30? " + words(2, 9)), (2, "What is 12 + 8 * 30?"), (3, "is 7 prime"),
            (4, "Why not?"), (5, "why"), (6, "")]
    kept = decontaminate.drop_contaminated(docs(spark, rows), items)
    assert sorted(r.doc_id for r in kept.collect()) == [2, 4, 6]
