"""Short messages labelled ham or spam: dedupe, shares, text statistics, normalized
text, term tables, tf-idf, and three naive Bayes classifiers with batch and stream
scoring.

Normalization is: lower-case, runs of letters and digits, the 181 English stop
words removed, then Porter stems joined by single spaces. Everything but the stem
step is a native expression; stems come from an Arrow-batched pandas UDF.
"""

from __future__ import annotations

from functools import reduce

from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewise.functions import text
from tablewise.operators import metrics
from tablewise.operators.models import load_latest, save_pipeline
from tablewise.operators.profile import histogram
from tablewise.operators.ranking import top_k_per_group
from tablewise.operators.relational import broadcast_if_small, dedupe_first
from tablewise.operators.split import train_test_split
from tablewise.session import fingerprint, run_dir
from tablewise.sources.files import read_csv
from tablewise.sources.tables import SMS_SCHEMA, read_table, require_columns, table_path

SMS = "sms_messages"


def read_message_file(spark: SparkSession, path: str) -> DataFrame:
    """Labelled messages from a Latin-1 CSV file, without its unnamed trailing columns."""
    rows = read_csv(spark, path, SMS_SCHEMA, encoding="ISO-8859-1", multi_line=True)
    return rows.select("msg_id", F.col("v1").alias("label"), F.col("v2").alias("text"))


class NormalizeText(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Text to space-joined Porter stems of its non-stop-word tokens ('' for NULL)."""

    stopWords = Param(Params._dummy(), "stopWords", "words removed before stemming", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None, stopWords=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        stops = self.getOrDefault(self.stopWords) if self.isDefined(self.stopWords) else None
        toks = text.tokens(F.col(self.getInputCol()), stops)
        return df.withColumn(self.getOutputCol(), text.stem_join(toks))


class TermsFromText(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Lower-cased runs of two or more word characters, as an array."""

    @keyword_only
    def __init__(self, inputCol=None, outputCol=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), text.terms(F.col(self.getInputCol())))


class LabelFromPrediction(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """'Spam' for prediction 1, else 'Not Spam'."""

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn("label", F.when(F.col("prediction") == 1.0, "Spam").otherwise("Not Spam"))


def load_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SMS)


def dedupe_messages(sms: DataFrame) -> DataFrame:
    """First (smallest msg_id) of each group with equal label and exact text."""
    return dedupe_first(sms.select("msg_id", "v1", "v2"), ["v1", "v2"], "msg_id")


def normalized(df: DataFrame, col: str = "v2", out: str = "text_norm") -> DataFrame:
    return NormalizeText(inputCol=col, outputCol=out).transform(df)


def class_shares(sms: DataFrame) -> DataFrame:
    frames = []
    for stage, df in [("raw", sms), ("deduplicated", dedupe_messages(sms))]:
        counts = df.filter(F.col("v1").isNotNull()).groupBy("v1").agg(F.count(F.lit(1)).alias("n"))
        total = df.select(F.count("v1")).scalar()
        frames.append(counts.select(F.lit(stage).alias("stage"), "v1", "n", (F.lit(100.0) * F.col("n") / total).alias("percent")))
    return reduce(lambda a, b: a.unionByName(b), frames)


def text_stats(sms: DataFrame) -> DataFrame:
    v2 = F.col("v2")
    return sms.select(
        "msg_id", "v1",
        F.length(v2).cast("int").alias("n_chars"),
        text.n_words(v2).alias("n_words"),
        text.n_sentences(v2).alias("n_sentences"),
    )


def message_tokens(sms: DataFrame) -> DataFrame:
    return sms.select("msg_id", text.tokens(F.col("v2")).alias("tokens"))


def class_term_counts(dedup_norm: DataFrame) -> DataFrame:
    """Occurrences of each normalized term per class."""
    words = dedup_norm.select("v1", F.explode(text.split_words(F.col("text_norm"))).alias("term"))
    return words.groupBy("v1", "term").agg(F.count(F.lit(1)).alias("n"))


def top_terms(sms: DataFrame, k: int = 30) -> DataFrame:
    counts = class_term_counts(normalized(dedupe_messages(sms)))
    ranked = top_k_per_group(counts, ["v1"], [F.desc("n"), F.asc("term")], k)
    return ranked.select("v1", F.col("rank").cast("int"), "term", "n")


def term_weights(sms: DataFrame, k: int = 200) -> DataFrame:
    top = top_terms(sms, k)
    peak = top.filter(F.col("rank") == 1).select("v1", F.col("n").alias("__top"))
    return top.join(peak, "v1").select("v1", "rank", "term", "n", (F.col("n") / F.col("__top")).alias("weight"))


def length_histogram(sms: DataFrame, bins: int = 20) -> DataFrame:
    lengths = sms.filter(F.col("v2").isNotNull()).select("v1", F.length("v2").alias("L"))
    return histogram(lengths, "L", bins, by="v1")


def long_term_counts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, term, tf) from the term rule over a text column."""
    return (
        docs.select(id_col, F.explode(text.terms(F.col(text_col))).alias("term"))
        .groupBy(id_col, "term")
        .agg(F.count(F.lit(1)).alias("tf"))
    )


def vocabulary(tf: DataFrame, max_terms: int | None = None) -> list[str]:
    """Sorted vocabulary; with a cap, the most frequent terms by total count, ties by term.

    The vocabulary is the fitted state of the vectorizer and is collected, like any
    fitted vocabulary; ``max_terms`` bounds it.
    """
    totals = tf.groupBy("term").agg(F.sum("tf").alias("total"))
    if max_terms is not None:
        totals = totals.orderBy(F.desc("total"), "term").limit(max_terms)
    return sorted(r["term"] for r in totals.select("term").collect())


def term_counts(sms: DataFrame, max_terms: int | None = None) -> DataFrame:
    docs = normalized(dedupe_messages(sms))
    tf = long_term_counts(docs, "msg_id", "text_norm")
    vocab = vocabulary(tf, max_terms)
    spark = sms.sparkSession
    index = spark.createDataFrame(list(enumerate(vocab)), "term_index int, term string")
    return tf.join(broadcast_if_small(index), "term").select("msg_id", "term", "term_index", "tf")


def tfidf(sms: DataFrame) -> DataFrame:
    """tf * (ln((1+n)/(1+df)) + 1), L2-normalized per message."""
    counts = term_counts(sms)
    n = dedupe_messages(sms).select(F.count(F.lit(1))).scalar()
    df_ = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    raw = counts.join(df_, "term").select(
        "msg_id", "term", (F.col("tf") * (F.log((1 + n) / (1 + F.col("df"))) + 1)).alias("raw")
    )
    norm = raw.groupBy("msg_id").agg(F.sqrt(F.sum(F.col("raw") * F.col("raw"))).alias("norm"))
    return raw.join(norm, "msg_id").select("msg_id", "term", (F.col("raw") / F.col("norm")).alias("weight"))


def class_text(sms: DataFrame) -> DataFrame:
    """One space-joined normalized text per class, in msg_id order, empty texts skipped.

    Texts are first joined within msg_id ranges (parallel), then the range pieces are
    joined in order; the final value of a class is necessarily one row.
    """
    docs = normalized(dedupe_messages(sms)).filter(F.length("text_norm") > 0)
    bucket = F.shiftright(F.col("msg_id"), 12)
    pieces = docs.groupBy("v1", bucket.alias("b")).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("msg_id", "text_norm"))), lambda s: s["text_norm"]), " "
        ).alias("piece")
    )
    return pieces.groupBy("v1").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("b", "piece"))), lambda s: s["piece"]), " ").alias("text")
    )


# --- classifiers -----------------------------------------------------------------------

MODEL_KINDS = ["gaussian", "multinomial", "bernoulli"]


def spam_study(spark: SparkSession, sms: DataFrame, key: str, seed: int = 42) -> tuple[DataFrame, str]:
    """Fit three naive Bayes models on a repeatable 80% of deduplicated messages and
    score the rest; the whole Bernoulli pipeline is saved. Returns (scores, model path)."""
    docs = dedupe_messages(sms).withColumn("label", F.when(F.col("v1") == "spam", 1.0).otherwise(0.0))
    split = train_test_split(docs, ["msg_id"], 0.2, seed)
    normalize = NormalizeText(inputCol="v2", outputCol="text_norm")
    to_terms = TermsFromText(inputCol="text_norm", outputCol="terms")
    prepared = to_terms.transform(normalize.transform(split)).persist()
    try:
        train = prepared.filter(~F.col("is_test"))
        test = prepared.filter(F.col("is_test"))
        vocab = vocabulary(long_term_counts(train, "msg_id", "text_norm"))
        rows = []
        chosen = None
        for kind in MODEL_KINDS:
            binary = kind == "bernoulli"
            vec = CountVectorizerModel.from_vocabulary(vocab, inputCol="terms", outputCol="features", binary=binary)
            nb = NaiveBayes(modelType=kind, smoothing=1.0, featuresCol="features", labelCol="label")
            model = nb.fit(vec.transform(train))
            scored = model.transform(vec.transform(test))
            s = metrics.binary_summary(metrics.confusion_counts(scored, "label", "prediction", positive=1.0))
            rows.append((kind, s["accuracy"], s["precision"], s["tn"], s["fp"], s["fn"], s["tp"]))
            if binary:
                chosen = PipelineModel(stages=[normalize, to_terms, vec, model, LabelFromPrediction()])
    finally:
        prepared.unpersist()
    path = save_pipeline(spark, chosen, "spam_model", key)
    out = spark.createDataFrame(
        rows, "model string, accuracy double, precision double, tn bigint, fp bigint, fn bigint, tp bigint"
    )
    return out, path


def _spam_key(data_dir: str) -> str:
    return fingerprint("spam_model", data_dir.rstrip("/"), 42)


def saved_spam_model(spark: SparkSession, data_dir: str) -> PipelineModel:
    found = load_latest(spark, "spam_model", _spam_key(data_dir))
    if found is None:
        spam_study(spark, load_messages(spark, data_dir), _spam_key(data_dir))
        found = load_latest(spark, "spam_model", _spam_key(data_dir))
    return found[0]


def score_messages(model: PipelineModel, sms: DataFrame) -> DataFrame:
    require_columns(sms, ["msg_id", "v2"], SMS)
    return model.transform(sms.select("msg_id", "v2")).select("msg_id", "label")


# --- queries over a data folder --------------------------------------------------------


def message_dedupe_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_messages(load_messages(spark, data_dir))


def message_class_shares_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_shares(load_messages(spark, data_dir))


def message_text_stats_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_stats(load_messages(spark, data_dir))


def message_tokens_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return message_tokens(load_messages(spark, data_dir))


def message_normalized_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return normalized(load_messages(spark, data_dir)).select("msg_id", "text_norm")


def message_top_terms_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_terms(load_messages(spark, data_dir), 30)


def message_term_weights_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_weights(load_messages(spark, data_dir), 200)


def message_length_histogram_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return length_histogram(load_messages(spark, data_dir), 20)


def message_term_counts_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return term_counts(load_messages(spark, data_dir))


def message_tfidf_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return tfidf(load_messages(spark, data_dir))


def message_class_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_text(load_messages(spark, data_dir))


def spam_study_query(spark: SparkSession, data_dir: str) -> DataFrame:
    out, _ = spam_study(spark, load_messages(spark, data_dir), _spam_key(data_dir))
    return out


def message_scoring_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return score_messages(saved_spam_model(spark, data_dir), load_messages(spark, data_dir))


def message_stream_scoring_query(spark: SparkSession, data_dir: str) -> DataFrame:
    from tablewise.streaming.scoring import read_scores, score_stream

    model = saved_spam_model(spark, data_dir)
    out = run_dir(spark, "stream", "message_scoring")
    score_stream(
        spark, table_path(data_dir, SMS), SMS_SCHEMA, lambda batch: score_messages(model, batch),
        f"{out}/out", f"{out}/checkpoint",
    )
    return read_scores(spark, f"{out}/out")


# --- reference SQL (DuckDB) -----------------------------------------------------------------

MESSAGE_DEDUPE_SQL = """
SELECT min(msg_id) AS msg_id, v1, v2 FROM sms_messages GROUP BY v1, v2
"""

MESSAGE_CLASS_SHARES_SQL = """
WITH d AS (SELECT min(msg_id) AS msg_id, v1, v2 FROM sms_messages GROUP BY v1, v2)
SELECT 'raw' AS stage, v1, count(*) AS n, 100.0 * count(*) / (SELECT count(v1) FROM sms_messages) AS percent
FROM sms_messages WHERE v1 IS NOT NULL GROUP BY v1
UNION ALL
SELECT 'deduplicated', v1, count(*), 100.0 * count(*) / (SELECT count(v1) FROM d) FROM d WHERE v1 IS NOT NULL GROUP BY v1
"""

_WS = r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"

MESSAGE_TEXT_STATS_SQL = (
    "SELECT msg_id, v1, CAST(length(v2) AS INTEGER) AS n_chars, "
    f"CAST(len(regexp_extract_all(v2, '[\\p{{L}}\\p{{N}}_]+|[^\\p{{L}}\\p{{N}}_{_WS}]+')) AS INTEGER) AS n_words, "
    "CAST(len(regexp_extract_all(v2, '[.!?]+')) + "
    f"CASE WHEN regexp_matches(regexp_extract(v2, '([^.!?]*)$', 1), '[^{_WS}]') THEN 1 ELSE 0 END AS INTEGER) AS n_sentences "
    "FROM sms_messages"
)

MESSAGE_LENGTH_HISTOGRAM_SQL = """
WITH l AS (SELECT v1, length(v2) AS L FROM sms_messages WHERE v2 IS NOT NULL),
s AS (SELECT min(L)::DOUBLE AS lo, max(L)::DOUBLE AS hi FROM l),
b AS (SELECT v1, CASE WHEN s.hi = s.lo THEN 1 ELSE least(CAST(floor(20 * (L - s.lo) / (s.hi - s.lo)) AS INTEGER) + 1, 20) END AS bin,
             s.lo AS lo0, s.hi AS hi0 FROM l, s)
SELECT v1, bin, lo0 + (bin - 1) * (hi0 - lo0) / 20 AS lo,
       CASE WHEN hi0 = lo0 THEN hi0 ELSE lo0 + bin * (hi0 - lo0) / 20 END AS hi, count(*) AS n
FROM b GROUP BY v1, bin, lo0, hi0
"""
