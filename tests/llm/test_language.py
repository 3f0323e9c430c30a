import pytest
from pyspark.sql import functions as F

from embergrid.llm import addresses, queries
from embergrid.llm.language import (
    FusionConfig,
    extract_document_evidence,
    identify_languages,
    extract_page_evidence,
)
from embergrid.llm.language_model import fit_language_model
from embergrid.llm.tables import load
from tests.llm.texts import EDGE_CASE_TEXTS, documents, with_conflicting_columns
from tests.support import make_df, collect_rows

EVIDENCE_SCHEMA = "doc_id string, text string, declared string, address string"
# Two synthetic languages share one word, so that word is ambiguous on its own.
GERMAN = "zwerg pfad " * 30
FRENCH = "quoi ville " * 30
EITHER = "taxi"


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (1, GERMAN + EITHER, "de"),
        (2, FRENCH + EITHER, "FR-ca"),
        (3, "other", None),
        (4, None, "de"),
    ]
    return fit_language_model(
        make_df(spark, rows, "doc_id bigint, text string, lang string")
    )


def identify_by_doc_id(spark, model, rows, **kwargs):
    evidence_df = with_conflicting_columns(
        make_df(spark, rows, EVIDENCE_SCHEMA), "language", "host", "scores", "vote"
    )
    predictions = identify_languages(
        evidence_df, model, FusionConfig(**kwargs)
    ).collect()
    assert len(predictions) == len(rows)
    return {row.doc_id: row for row in predictions}


def test_each_evidence_source_resolves_ambiguous_text(spark, model):
    predictions = identify_by_doc_id(
        spark,
        model,
        [
            *[(None, GERMAN, None, "https://one.mixed.test/")] * 20,
            *[(None, FRENCH, None, "https://two.mixed.test/")] * 20,
            *((None, FRENCH, None, f"blog{i}.paris.test") for i in range(9)),
            *((None, GERMAN, None, f"blog{i}.berlin.test") for i in range(9)),
            *((None, FRENCH, None, f"site{i}.example") for i in range(9)),
            *((None, GERMAN, None, f"site{i}.invalid") for i in range(9)),
            ("de by host", EITHER, None, "http://one.mixed.test/x"),
            ("fr by host", EITHER, None, "http://two.mixed.test/x"),
            ("fr by domain", EITHER, None, "new.paris.test"),
            ("de by domain", EITHER, None, "new.berlin.test"),
            ("fr by learnt suffix", EITHER, None, "new.example"),
            ("de by learnt suffix", EITHER, None, "new.invalid"),
            ("fr by country", EITHER, None, "example.fr"),
            ("de by country", EITHER, None, "example.co.at"),
            ("fr by markup", EITHER, "fr-FR", None),
            ("de by markup", EITHER, "DE", None),
            ("de by text against all else", GERMAN, "fr", "https://two.mixed.test/"),
        ],
    )
    del predictions[None]
    assert {name: row.language for name, row in predictions.items()} == {
        name: name[:2] for name in predictions
    }
    assert min(row.confidence for row in predictions.values()) > 0.7


def test_document_is_excluded_from_its_own_prior(spark, model):
    baseline = identify_by_doc_id(spark, model, [("a", "taxi taxi pf", None, "host")])[
        "a"
    ]
    low_smoothing = identify_by_doc_id(
        spark, model, [("a", "taxi taxi pf", None, "host")], smoothing=0.01
    )["a"]
    assert (
        0.5 < baseline.confidence < 0.9999
        and low_smoothing.confidence == pytest.approx(baseline.confidence)
    )


def test_rejects_undetermined_and_non_target_languages(spark, model):
    texts = {
        "null": None,
        "empty": "",
        "digits": "12 + 3",
        "foreign": "это другой язык " * 9,
        "unwanted": FRENCH,
    }
    rows = [
        (name, text, "de", "example.de")
        for name, text in {**texts, "long": GERMAN * 9000}.items()
    ]
    predictions = identify_by_doc_id(spark, model, rows, wanted=("de",))
    assert [name for name, row in predictions.items() if row.accepted] == ["long"]
    assert [predictions[name].language for name in texts] == [
        "und",
        "und",
        "und",
        "und",
        "fr",
    ]
    assert predictions["null"].confidence == 0


def test_tie_resolves_to_first_language(spark, model):
    assert (
        identify_by_doc_id(spark, model, [("tie", EITHER, "xx", None)])["tie"].language
        == "de"
    )


def test_handles_empty_input_and_empty_training_set(spark, model):
    assert identify_by_doc_id(spark, model, []) == {}
    empty_model = fit_language_model(documents(spark, []))
    predictions = identify_by_doc_id(
        spark, empty_model, [(text, text, "en", "a.test") for text in EDGE_CASE_TEXTS]
    )
    assert [row.accepted for row in map(predictions.get, EDGE_CASE_TEXTS)] == [
        False
    ] * 3 + [True] * (len(EDGE_CASE_TEXTS) - 3)


def test_extracts_visible_text_and_declared_language_from_pages(spark):
    html = "<HTML class=a LANG='de-AT'><style>p{}</style><script>'</p>'</script><!-- x --><p>Hallo&amp;du"
    pages_df = make_df(
        spark, [(1, "u", html), (2, None, None)], "page_id int, url string, html string"
    )
    (_, text, declared, _), null_row = collect_rows(extract_page_evidence(pages_df))
    assert (
        text.split() == ["Hallo", "du"]
        and declared == "de"
        and null_row == (2, None, None, None)
    )


def test_parses_host_domain_and_suffix_from_url(spark):
    expected = {
        "https://me@WWW.Shop.Example.co.uk.:8080/a?b=http://c": (
            "shop.example.co.uk",
            "example.co.uk",
            "co.uk",
        ),
        "a.b.example.com": ("a.b.example.com", "example.com", "com"),
        "http://192.0.2.7/": ("192.0.2.7", "192.0.2.7", ""),
        "src3": ("src3", "src3", ""),
        None: ("", "", ""),
    }
    host = addresses.site(F.col("address"))
    urls_df = make_df(spark, zip(expected), "address string")
    assert collect_rows(
        urls_df.select(host, addresses.domain(host), addresses.suffix(host))
    ) == list(expected.values())


def test_identifies_held_out_document_languages_from_text_only(spark, data_dir):
    docs = load(spark, data_dir, "documents")
    is_held_out = F.pmod(F.xxhash64("text"), 2) == 0
    model = fit_language_model(docs.filter(~is_held_out), rows_per_language=30)
    evidence_df = extract_document_evidence(
        docs.filter(is_held_out).withColumn("lang", F.lit(None).cast("string"))
    )
    comparison_df = identify_languages(evidence_df, model).join(docs, "doc_id")
    assert (
        comparison_df.agg(
            F.avg((F.col("language") == F.col("lang")).cast("int"))
        ).first()[0]
        > 0.98
    )


def test_query_covers_documents_and_pages(spark, tiny_dir):
    counts_df = queries.fused_languages(spark, tiny_dir).selectExpr(
        "count(DISTINCT doc_id)",
        "count(DISTINCT page_id)",
        "avg(int(accepted AND language = declared)) > 0.97",
    )
    assert collect_rows(counts_df) == [
        (
            *(load(spark, tiny_dir, name).count() for name in ("documents", "pages")),
            True,
        )
    ]
