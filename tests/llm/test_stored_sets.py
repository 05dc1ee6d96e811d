from tallyframe.llm import jaccard
from tallyframe.llm.common import persisted


def test_shingle_sets_are_stored_once_whatever_their_bands(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(jaccard, "persisted", lambda df: stored.append(persisted(df)) or stored[-1])
    words = [f"word{i}" for i in range(40)]  # 36 shingles: near the end of a size band
    docs = spark.createDataFrame([(1, " ".join(words)), (2, " ".join([*words[:-1], "other"]))], "doc_id long, text string")
    assert {r.component_id for r in jaccard.near_duplicates(docs).collect()} == {1}
    assert [df.count() for df in stored if "items" in df.columns] == [2]


def test_a_passage_that_many_documents_share_does_not_bring_their_sets_together(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(jaccard, "persisted", lambda df: stored.append(persisted(df)) or stored[-1])
    shared = " ".join(f"notice{i}" for i in range(60))
    texts = [shared + "".join(f" own{n}x{i}" for i in range(60)) for n in range(30)]
    docs = spark.createDataFrame([*enumerate(texts), (30, texts[7] + " more")], "doc_id long, text string")
    classes = {r.doc_id: r.component_id for r in jaccard.near_duplicates(docs).collect()}
    assert classes == {n: n for n in range(30)} | {30: 7}
    assert [df.count() for df in stored if "items" in df.columns] == [2]
