import pytest

from kassaflow.llm.language import fit_languages, identify_languages

ENGLISH = "the cat sat on the mat and then it went to the house with the other cats of the street "
GERMAN = "die katze sitzt auf der matte und dann ging sie in das haus mit den anderen katzen der strasse "


@pytest.fixture(scope="module")
def model(spark):
    rows = [(ENGLISH[i:] + ENGLISH, "en") for i in range(20)] + [(GERMAN[i:] + GERMAN, "de") for i in range(20)]
    rows += [(None, "fr"), ("no label", None), ("", "en")]
    return fit_languages(spark.createDataFrame(rows, "text string, lang string"))


def found(docs, model):
    return {r["doc_id"]: r for r in identify_languages(docs, model).collect()}


def test_single_languages_and_mixtures(documents, model):
    out = found(documents(["the street and the house", "und dann die katzen", ENGLISH * 3 + GERMAN]), model)
    assert [out[i]["lang_pred"] for i in range(3)] == ["en", "de", "en"]
    assert out[0]["score"] == out[1]["score"] == 1.0
    shares = {x["lang"]: x["share"] for x in out[2]["languages"]}
    assert shares["en"] == pytest.approx(0.75, abs=0.08) and shares["de"] == pytest.approx(0.25, abs=0.08)


def test_texts_without_letters_are_undetermined(documents, model):
    out = found(documents([None, "", " \n ", "12 !? 34", "ß", "THE CAT"]), model)
    assert [out[i]["lang_pred"] for i in range(4)] == ["und"] * 4
    assert all(out[i]["score"] == 0 and out[i]["languages"] == [] for i in range(4))
    assert out[4]["lang_pred"] in ("de", "en") and out[5]["lang_pred"] == "en"


def test_long_text_and_empty_table(documents, model):
    assert found(documents([GERMAN * 20_000]), model)[0]["lang_pred"] == "de"
    assert found(documents([]), model) == {}


def test_no_labelled_text_leaves_all_undetermined(spark, documents):
    none = fit_languages(spark.createDataFrame([(None, "en")], "text string, lang string"))
    assert found(documents(["some words"]), none)[0]["lang_pred"] == "und"


def test_held_out_accuracy(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    out = identify_languages(docs, fit_languages(docs.where("doc_id % 4 <> 0"))).join(docs, "doc_id").where("doc_id % 4 = 0")
    right, n = out.selectExpr("avg(int(lang = lang_pred))", "count(*)").first()
    assert n > 200 and right > 0.98
