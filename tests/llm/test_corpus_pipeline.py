import random

import corpus_pipeline


def made_up_tables(spark, root):
    """Documents with planted copies, a shared passage, benchmark text, and odd rows."""
    r = random.Random(9)
    words = lambda n: " ".join("".join(r.choice("abcdefghiklmno") for _ in range(r.randint(2, 8))) for _ in range(n))
    bench, passage, copied = words(30), words(90), words(400)
    rows = [(i, words(200), "en", "s", 1) for i in range(30)]
    rows += [(100, copied, "en", "s", 1), (101, copied, None, "s", 1), (102, copied + " end", "en", None, 1)]
    rows += [(110 + i, f"{words(80)} {passage} {words(80)}", "en", "s", 1) for i in range(3)]
    rows += [(120, f"{words(60)} {bench} {words(60)}", "en", "s", 1), (130, None, "en", "s", 1), (131, "12 !!", None, None, None), rows[0]]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{root}/documents.parquet")
    spark.createDataFrame([(1, bench)], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return {row[0]: row[1] for row in rows}, passage


def test_every_decision_takes_effect(spark, tmp_path):
    root = str(tmp_path)
    texts, passage = made_up_tables(spark, root)
    docs = spark.read.parquet(f"{root}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.stored(stage(spark, docs, root), "test-stage")
        assert docs.columns == columns, name
    left = {r.doc_id: r.text for r in docs.collect()}
    assert docs.count() == len(left)
    assert set(left) == {*range(30), 100, 110, 111, 112}
    assert all(left[i] == texts[i] for i in [*range(30), 100])
    assert all(passage[20:-20] not in left[i] and len(left[i]) > 500 for i in (110, 111, 112))
    out = corpus_pipeline.run(spark, root).collect()
    assert {r.doc_id for r in out} == set(left) and all(4 * r.n_tokens == len(r.ids) for r in out)


def test_one_document_stays_of_each_group(spark):
    # Made-up texts: two groups without ids, and an id that stands for texts of two groups.
    r = random.Random(3)
    one, two, three, four = (" ".join("".join(r.choices("abcdefgh", k=6)) for _ in range(300)) for _ in range(4))
    rows = [(None, one), (None, one + "!"), (None, two), (None, two + "!"), (5, three), (6, three + "!"), (5, four), (4, four + "!")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    left = [(r.doc_id, r.text.rstrip("!")) for r in corpus_pipeline.one_of_near_duplicates(spark, docs, "").collect()]
    assert sorted(left, key=str) == sorted([(None, one), (None, two), (5, three), (4, four)], key=str)


def test_cuts_split_no_character_and_spare_all_others(spark):
    # Made-up texts: é and è share their first byte, è and ê surround the passage, and one text holds U+FFFD.
    passage = "".join(random.Random(4).choices("abcdefgh ", k=500))
    rows = [(1, f"\ufffd one é{passage}é 1", 0), (2, f"two è{passage}ê 2", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    left = {r.doc_id: (r.text, r.n_chars) for r in corpus_pipeline.no_repeated_passages(spark, docs, "").collect()}
    assert left == {1: ("\ufffd one é 1", 9), 2: ("two è 2", 7)}


def test_passages_of_little_over_fifty_words_are_cut(spark):
    # Made-up texts: 55 words take about 300 bytes. A repeated line of ten words stays.
    r = random.Random(5)
    words = lambda n: " ".join("".join(r.choices("abcdefgh", k=r.randint(2, 7))) for _ in range(n))
    passage, line = words(55), words(10)
    own = {i: (words(70), words(70)) for i in range(3)}
    rows = [(i, f"{a} {i}\n{passage}\n{i} {b}\n{line}", 0) for i, (a, b) in own.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    left = {r.doc_id: r.text for r in corpus_pipeline.no_repeated_passages(spark, docs, "").collect()}
    assert left == {i: f"{a} {i}{i} {b}\n{line}" for i, (a, b) in own.items()}


def test_empty_documents(spark, tmp_path):
    made_up_tables(spark, str(tmp_path))
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, str(tmp_path)).count() == 0
