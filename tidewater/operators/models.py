"""Learned models: a news category classifier, a paper topic model and a DNS traffic
anomaly model.  All train and score with Spark ML on the cluster; fitted models
are saved so later jobs can reuse them.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.clustering import LDA
from pyspark.ml.feature import CountVectorizer, HashingTF, IndexToString, RegexTokenizer, StopWordsRemover, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.search import STOP_WORDS

TEST_SUFFIXES = ("0", "1", "2", "3")


def split_articles(articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Train on articles whose id does not end in 0-3; test on the rest."""
    is_test = F.substring("article_id", -1, 1).isin(*TEST_SUFFIXES)
    return articles.where(~is_test), articles.where(is_test)


def _text(articles: DataFrame) -> DataFrame:
    return articles.select(
        "article_id",
        F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("content", F.lit(""))).alias("text"),
        F.col("category").alias("label"),
    )


def train_category_classifier(
    articles: DataFrame, model_path: str | None = None, num_features: int = 1 << 18
) -> PipelineModel:
    """Fit title+content words -> hashed term counts -> multinomial naive Bayes on the training split.

    The returned model maps ``text`` to ``predicted`` (a category name) and
    needs no label column, so scoring never sees test labels.
    """
    train, _test = split_articles(_text(articles))
    indexer = StringIndexer(inputCol="label", outputCol="label_index").fit(train)
    tokenizer = RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    stop = StopWordsRemover(inputCol="words", outputCol="terms", stopWords=STOP_WORDS)
    tf = HashingTF(inputCol="terms", outputCol="features", numFeatures=num_features)
    nb = NaiveBayes(featuresCol="features", labelCol="label_index", modelType="multinomial", smoothing=1.0)
    fitted = Pipeline(stages=[tokenizer, stop, tf, nb]).fit(indexer.transform(train))
    back = IndexToString(inputCol="prediction", outputCol="predicted", labels=indexer.labels)
    model = PipelineModel(stages=[*fitted.stages, back])
    if model_path:
        model.write().overwrite().save(model_path)
    return model


def predict_categories(model: PipelineModel, articles: DataFrame) -> DataFrame:
    """``(article_id, label, predicted)`` for the held-out articles."""
    _train, test = split_articles(_text(articles))
    scored = model.transform(test.select("article_id", "text"))
    return scored.select("article_id", "predicted").join(test.select("article_id", "label"), "article_id").select(
        "article_id", "label", "predicted"
    )


def topic_model(
    papers: DataFrame, k: int = 8, max_iter: int = 20, vocab_size: int = 1 << 20, model_path: str | None = None
) -> DataFrame:
    """Latent topics of stored abstracts (LDA); each paper with its topic mixture and top topic.

    Every iteration reads every abstract.
    """
    docs = papers.where(F.col("abstract").isNotNull()).select("id", "abstract")
    tokenizer = RegexTokenizer(inputCol="abstract", outputCol="words", pattern=r"[^\p{L}\p{N}]+", toLowercase=True)
    stop = StopWordsRemover(inputCol="words", outputCol="terms", stopWords=STOP_WORDS)
    cv = CountVectorizer(inputCol="terms", outputCol="features", vocabSize=vocab_size, minDF=2.0)
    lda = LDA(k=k, maxIter=max_iter, optimizer="online", subsamplingRate=1.0, seed=7, featuresCol="features")
    model = Pipeline(stages=[tokenizer, stop, cv, lda]).fit(docs)
    if model_path:
        model.write().overwrite().save(model_path)
    mix = vector_to_array(F.col("topicDistribution"))
    scored = model.transform(docs).select("id", mix.alias("topic_mixture"))
    top = F.array_position(F.col("topic_mixture"), F.array_max("topic_mixture")) - 1
    return scored.select("id", "topic_mixture", top.cast("int").alias("top_topic"))


def dns_hourly_features(queries: DataFrame, responses: DataFrame) -> DataFrame:
    """Per domain and UTC hour: queries, distinct clients and the share of NXDOMAIN responses."""
    q = queries.groupBy("domain", F.date_trunc("hour", "captured_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("queries"), F.approx_count_distinct("client", 0.02).alias("clients")
    )
    r = responses.groupBy("domain", F.date_trunc("hour", "captured_at").alias("hour")).agg(
        F.avg(F.when(F.col("rcode") == 3, 1.0).otherwise(0.0)).alias("nx_share")
    )
    return q.join(r, ["domain", "hour"], "left").fillna({"nx_share": 0.0})


def dns_anomaly_scores(features: DataFrame, train_until: str, z: float = 3.0) -> DataFrame:
    """Score each domain-hour against that domain's behaviour before ``train_until``.

    The model is, per domain, the mean and population standard deviation of
    hourly queries over every training hour of the grid (hours without queries
    count 0), and of distinct clients and NXDOMAIN share over the hours that
    had queries.  An hour's score is the largest absolute z-score of its three
    features (deviations floored so a constant history does not divide by
    zero).  Hours from ``train_until`` on are scored; domains with no training
    history are scored against the global baseline.
    """
    cut = F.to_timestamp(F.lit(train_until))
    train = features.where(F.col("hour") < cut)
    first_hour = train.agg(F.min("hour")).first()[0]
    if first_hour is None:
        hours = 1.0
    else:
        span = train.agg(
            ((F.unix_seconds(cut) - F.unix_seconds(F.min("hour"))) / F.lit(3600.0)).alias("h")
        ).first()["h"]
        hours = max(float(span), 1.0)
    n = F.lit(hours)
    s1, s2 = F.sum("queries"), F.sum(F.col("queries") * F.col("queries"))
    per_domain = train.groupBy("domain").agg(
        (s1 / n).alias("queries_mean"),
        F.sqrt(F.greatest(F.lit(0.0), s2 / n - (s1 / n) * (s1 / n))).alias("queries_std"),
        F.avg("clients").alias("clients_mean"),
        F.stddev_pop("clients").alias("clients_std"),
        F.avg("nx_share").alias("nx_share_mean"),
        F.stddev_pop("nx_share").alias("nx_share_std"),
    )
    overall = per_domain.agg(*[F.avg(c).alias(c) for c in per_domain.columns if c != "domain"]).first()
    test = features.where(F.col("hour") >= cut).join(per_domain, "domain", "left")
    zs = []
    for c in ["queries", "clients", "nx_share"]:
        mean = F.coalesce(F.col(f"{c}_mean"), F.lit(float(overall[f"{c}_mean"] or 0.0)))
        std = F.coalesce(F.col(f"{c}_std"), F.lit(float(overall[f"{c}_std"] or 0.0)))
        floor = F.lit(0.05) if c == "nx_share" else F.lit(1.0)
        zs.append(F.abs(F.col(c) - mean) / F.greatest(std, floor))
    score = F.greatest(*zs)
    return test.select(
        "domain",
        "hour",
        "queries",
        "clients",
        F.round("nx_share", 6).alias("nx_share"),
        F.round(score, 6).alias("score"),
        (score > F.lit(z)).alias("is_anomaly"),
    )
