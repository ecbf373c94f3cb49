"""Named jobs that each run one operator with its standard settings on a full corpus table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat_ws,
    count,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from curbwatch.llm import (
    decontamination,
    packing,
    quality,
    secret_scan,
    simhash,
    toxicity,
    urls,
)
from curbwatch.llm.chat_layouts import normalise_turns
from curbwatch.llm.chat_template import ChatTemplate, format_chats
from curbwatch.llm.corpus import Corpus
from curbwatch.llm.neighbours import VectorIndex
from curbwatch.llm.policy import (
    MIN_GRADE,
    OWNERSHIP,
    SEQUENCE_TOKENS,
    SITE_RULES,
    labels_to_grades,
    packing_vocabulary,
    shard_vocabulary,
)
from curbwatch.llm.training_order import write_training_order
from curbwatch.workspace import new_folder


def chat_digests(
    records: DataFrame, template: ChatTemplate = ChatTemplate(), segmented: bool = False
) -> DataFrame:
    """Format each ``conv_id``'s JSON ``record``, parse it back, and return counts and digests.

    ``turns_sha256`` covers each turn's role and text, each followed by a newline. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text under the loss mask.

    If ``segmented``, records carry the ``segment`` column from ``collect_turns_bounded``. Segments
    are formatted and parsed independently. Only the text to be hashed is then merged, since
    per-segment SHA-256 digests can't be combined.
    """
    formatted = col("formatted")
    parsed = format_chats(normalise_turns(records), template).withColumns(
        {
            "turns": template.parse(formatted),
            "loss": array_join(template.texts_under(formatted, col("loss_spans")), ""),
            "segment": col("segment") if segmented else lit(None).cast("long"),
        }
    )
    lines = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    is_unsegmented = col("segment").isNull()
    segments = parsed.select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        _hash_if(is_unsegmented, array_join(lines, "")).alias("turns_sha256"),
        length("loss").cast("long").alias("loss_chars"),
        _hash_if(is_unsegmented, col("loss")).alias("loss_sha256"),
        length(formatted).cast("long").alias("formatted_chars"),
        "layout",
        "segment",
    )
    return _merge_segment_digests(segments) if segmented else segments.drop("segment")


def _merge_segment_digests(segments: DataFrame) -> DataFrame:
    """Aggregate by conversation, keeping existing digests or hashing the concatenated segments."""

    def digest(col_name: str) -> Column:
        ordered_values = sort_array(collect_list(struct("segment", col_name)))[col_name]
        return _hash_if(count("segment") > 0, array_join(ordered_values, "")).alias(
            col_name
        )

    return segments.groupBy("conv_id").agg(
        F.sum("n_turns").alias("n_turns"),
        digest("turns_sha256"),
        F.sum("loss_chars").alias("loss_chars"),
        digest("loss_sha256"),
        F.sum("formatted_chars").alias("formatted_chars"),
        F.min("layout").alias("layout"),
    )


def _hash_if(condition: Column, text: Column) -> Column:
    return when(condition, sha2(text, 256)).otherwise(text)


def training_sequences(
    spark: SparkSession, data_dir: str, output: str | None = None, key: str = "epoch-0"
) -> DataFrame:
    """Write all documents as shuffled token shards, then read them back as one row per slot."""
    documents = Corpus(spark, data_dir).documents
    output = output or new_folder(spark, "shards")
    shards = write_training_order(
        documents, output, shard_vocabulary(), key, SEQUENCE_TOKENS
    )
    return shards.to_frame(spark).withColumn("ids_crc32", crc32("ids"))


def packing_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's best-fit placement and a checksum of its token ids."""
    documents = Corpus(spark, data_dir).documents
    chunks = packing.tokenize_into_chunks(
        documents, packing_vocabulary(), SEQUENCE_TOKENS
    )
    chunks = chunks.withColumn("ids_crc32", crc32("ids")).drop("ids")
    return packing.pack(chunks, SEQUENCE_TOKENS).select(
        *chunks.columns, "sequence_id", "offset"
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of not being junk, and ``keep`` flag."""
    corpus = Corpus(spark, data_dir)
    documents = corpus.documents
    model = quality.fit_quality(documents, labels_to_grades(corpus.labels))
    scored = quality.score_quality(documents, model, MIN_GRADE)
    return scored.select("doc_id", "expected_grade", "tail_probability", "keep")


def nearest_embeddings(
    spark: SparkSession, data_dir: str, query_step: int = 20, k: int = 20
) -> DataFrame:
    """Find ``k`` approximate neighbours for each vector whose id is a multiple of ``query_step``."""
    embeddings = Corpus(spark, data_dir).embeddings
    queries = embeddings.filter(col("vec_id") % query_step == 0)
    return VectorIndex.build(embeddings).search(queries, k)


def url_verdicts(pages: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Classify each page as allowed or blocked by the site rules, falling back to ``blocklist``."""
    classified = urls.classify_urls(
        pages.select("page_id", "url"), SITE_RULES, blocklist
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "canonical_url", "listed"
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the first document in its near-duplicate cluster."""
    hex_fingerprint = lower(lpad(F.hex("fingerprint"), 16, "0"))
    components = simhash.find_near_duplicates(Corpus(spark, data_dir).documents)
    return components.withColumn("fingerprint", hex_fingerprint)


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap the benchmark, and which items they match."""
    corpus = Corpus(spark, data_dir)
    return decontamination.find_contamination(
        corpus.documents, corpus.benchmark
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        _format_spans(col("spans"), "start", "end").alias("spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, excluding a 20% ``held_out`` split from training.

    ``predicted`` thresholds the score at 0.5, and ``flagged`` uses the per-language ``threshold``.
    """
    corpus = Corpus(spark, data_dir)
    documents = corpus.documents
    held_out = crc32(col("doc_id").cast("string")) % 5 == 0
    model = toxicity.fit_toxicity(documents, corpus.labels.filter(~held_out))
    return toxicity.flag_toxic(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= toxicity.DEFAULT_THRESHOLD).cast("int").alias("predicted"),
        "lang",
        "threshold",
        "flagged",
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each document, with counts by kind and verdict and match spans.

    ``base_sha256`` covers findings confirmed by pattern alone, regardless of where else they occur.
    """

    def count_findings(field: str, value: str) -> Column:
        matching = F.filter("findings", lambda finding: finding[field] == value)
        return size(matching).cast("long").alias(f"n_{value}")

    def to_span(finding: Column) -> Column:
        other_fields = (
            finding[field].alias(field) for field in ("precedence", "end", "kind")
        )
        return struct(finding["match_start"].alias("start"), *other_fields)

    kinds = secret_scan.CERTAIN_KINDS
    spans = sort_array(transform("findings", to_span))
    confirmed_spans = F.filter(spans, lambda match: match["kind"].isin(*kinds))
    documents = Corpus(spark, data_dir).documents.select("doc_id", "source", "text")
    return secret_scan.scan_secrets(documents, OWNERSHIP).select(
        "doc_id",
        *(count_findings("kind", kind) for kind in kinds),
        sha2(_format_spans(confirmed_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(spans, "kind", "start", "end").alias("spans"),
        count_findings("verdict", secret_scan.LIVE),
        count_findings("verdict", secret_scan.EXAMPLE),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format an array of structs as a comma-separated string with colon-separated fields."""
    formatted = transform(
        spans, lambda span: concat_ws(":", *(span[field] for field in fields))
    )
    return array_join(formatted, ",")
