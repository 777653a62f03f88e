"""Tests that the secret scan redacts credentials and preserves similar-looking non-secrets."""

import pytest
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql.functions import array, col, expr, lit, regexp_replace, xxhash64

from termfit.errors import EmptyInputError
from termfit.llm import tables
from termfit.llm.forest import train_forest
from termfit.llm.secret_examples import generate_synthetic_findings
from termfit.llm.secret_features import extract_features
from termfit.llm.secret_scan import scan_secrets, train_secret_forest

# All credentials in this file are fake test values.
HEX_TOKEN = "9f2c41d7a03be6581c4f7d2e90ab36c5d18e47f0"
RANDOM_TOKEN = "q7ZrK2mXw9TfLb4VdN8sHc1JyP6gEa3U"
PRIVATE_KEY_BLOCK = f"-----BEGIN RSA PRIVATE KEY-----\n{RANDOM_TOKEN * 2}\nQm4=\n-----END RSA PRIVATE KEY-----"

SECRET_CASES = [
    ('so token = "{}" then', HEX_TOKEN),
    ("curl -H 'Authorization: Bearer {}'", RANDOM_TOKEN),
    ("SERVICE_API_KEY={}\nDEBUG=1", RANDOM_TOKEN),
    ("é😀 left {} in the notes", "AKIA" + "Q3ZR7KXW2TFLB4VD"),
    ("mysql://root:{}@localhost/shop", "t9$Kq2vX7w"),
    ("password: {}", "Zr8!kfQ2xm"),
    ("my key:\n{}\nthanks", PRIVATE_KEY_BLOCK),
]
NON_SECRET_TEXTS = [
    f"fixed in commit {HEX_TOKEN}",
    f'sha1: "{HEX_TOKEN}"',
    f'api_key = "{"x" * 24}"',
    'token = "your_access_token_here"',
    "order 4026083977531332 has shipped",
    "call AbstractSessionFactoryHandler now",
    "see docs/install/getting-started-guide",
    "user id: 123e4567-e89b-42d3-a456-426614174000",
]


@pytest.fixture(scope="module")
def forest(spark):
    return train_secret_forest(generate_synthetic_findings(spark))


@pytest.fixture(scope="module")
def scan(frame, forest):
    scan_col = scan_secrets("text", "path", forest)

    def scan_texts(texts: list, path: str | None = None) -> list:
        df = frame("text string, path string", [(text, path) for text in texts])
        return [result for (result,) in df.select(scan_col).collect()]

    return scan_texts


def test_secrets_are_located_and_redacted(scan):
    results = scan([line.format(value) for line, value in SECRET_CASES])
    assert [result.text for result in results] == [
        line.format("[SECRET]") for line, _ in SECRET_CASES
    ]
    spans = [
        [(f.start, f.length) for f in result.findings if f.is_secret]
        for result in results
    ]
    assert spans == [[(line.index("{}"), len(value))] for line, value in SECRET_CASES]


def test_non_secrets_are_candidates_but_not_redacted(scan):
    results = scan(NON_SECRET_TEXTS)
    assert [result.text for result in results] == NON_SECRET_TEXTS
    assert all(result.findings for result in results)


def test_file_path_affects_classification(scan):
    text = f'token = "{HEX_TOKEN}"'
    assert scan([text], "tests/test_client.py")[0].text == text
    assert scan([text], "app/client.py")[0].text == 'token = "[SECRET]"'


def test_handles_many_findings_and_long_token_in_one_text(scan):
    line = f'commit {HEX_TOKEN} sets token = "{{}}"\n'
    text = line.format(HEX_TOKEN) * 1000 + "ab-" * 100_000
    (result,) = scan([text])
    assert result.text == line.format("[SECRET]") * 1000 + "ab-" * 100_000
    assert [text[f.start :][: f.length] for f in result.findings[:-1]] == [
        HEX_TOKEN
    ] * 2000


def test_accuracy_on_held_out_findings(spark, forest):
    findings = generate_synthetic_findings(spark, 2000, seed=1)
    features = extract_features(*map(col, ("value", "before", "after", "path")))
    vote_share = forest.vote_shares(array(features))[0]
    assert findings.where((vote_share >= 0.5) == col("is_secret")).count() > 0.96 * 2000


def test_vote_shares_match_mllib_tree_predictions(spark):
    features_col = array(*(xxhash64("id", lit(n)) / 2.0**63 for n in range(3))).alias(
        "features"
    )
    examples = spark.range(0, 300, 1, 1).select(features_col)
    examples = examples.withColumn("label", expr("features[0] * features[1] > 1e-4"))
    vectors = examples.select(array_to_vector("features"), expr("int(label)"))
    vectors = vectors.toDF("features", "label")
    trees = RandomForestClassifier(numTrees=5, maxDepth=4, seed=0).fit(vectors).trees
    vote_share = train_forest(examples, 5, 4).vote_shares(array("features"))[0]
    for features, share in examples.select("features", vote_share).take(40):
        assert share == sum(tree.predict(Vectors.dense(features)) for tree in trees) / 5


def test_training_requires_both_classes(spark):
    with pytest.raises(EmptyInputError):
        train_secret_forest(generate_synthetic_findings(spark, 50).where("is_secret"))


def test_edge_case_rows_and_empty_input(odd_documents, documents, forest):
    scan_col = scan_secrets("text", "source", forest)
    for text, result in odd_documents.select("text", scan_col).collect():
        assert tuple(result) == ([], text or "")
    assert documents([]).select(scan_col).collect() == []


def test_redacts_only_secrets_without_udfs_or_shuffles(
    spark, small_dir, forest, capsys
):
    expected_col = regexp_replace("text", '"[0-9a-f]{40}"', '"[SECRET]"')
    docs = tables.load(spark, small_dir, "documents")
    scanned_df = docs.select(expected_col, scan_secrets("text", "source", forest).text)
    expected, actual = zip(*scanned_df.collect())
    assert actual == expected and "[SECRET]" in "".join(actual)
    scanned_df.explain()
    assert not any(map(capsys.readouterr().out.count, ("Python", "Arrow", "Exchange")))
