from pyspark.sql import functions as F

from sparktab.llm.language import UNDETERMINED, drop_undetermined, fit, identify
from tests.llm.samples import docs


def test_held_out_accuracy(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    found = identify(rows, fit(rows.where(~held_out))).where(held_out)
    right, n = found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int")), F.count("*")).first()
    assert n > 100 and right > 0.97


def test_odd_texts_and_clashing_columns(spark):
    train = docs(spark, [("the cat and the dog", "en"), ("der Hund und die Katze", "de"), (None, "en"), ("x", None)],
                 "text string, lang string")
    model = fit(train)
    assert model.languages == ["de", "en"]
    rows = [(1, "the dog and the cat", 5.0), (2, "die Katze und der Hund " * 9999, 5.0), (3, None, 5.0), (4, "", 5.0),
            (5, "12 €!", 5.0), (6, "日本", 5.0), (6, "日本", 5.0)]
    df = docs(spark, rows, "doc_id long, text string, Score double")
    found = identify(df, model)
    assert [r.lang_pred for r in found.collect()][:5] == ["en", "de", UNDETERMINED, UNDETERMINED, UNDETERMINED]
    assert found.columns == ["doc_id", "text", "lang_pred", "score"]
    kept = drop_undetermined(df, model)
    assert kept.columns == df.columns
    assert [(r.doc_id, r.Score) for r in kept.collect()] == [(1, 5.0), (2, 5.0)]


def test_only_texts_in_unlearned_languages_go(spark, sf_small):
    rows = spark.read.parquet(f"{sf_small}/documents.parquet").select("doc_id", "text", "lang").where("length(text) > 0")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = fit(rows.where(~held_out))
    strange = docs(spark, [(-1, "Все люди рождаются свободными и равными в своём достоинстве и правах.", None),
                           (-2, "すべての人間は、生まれながらにして自由である。", None),
                           (-3, "Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw.", None)],
                   "doc_id long, text string, lang string")
    kept = drop_undetermined(rows.where(held_out).union(strange), model)
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in rows.where(held_out).collect())


def test_without_labels_nothing_is_determined(spark):
    model = fit(docs(spark, [], "text string, lang string"))
    assert [r.lang_pred for r in identify(docs(spark, [(1, "text")]), model).collect()] == [UNDETERMINED]
