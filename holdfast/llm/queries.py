"""The corpus operators with their production settings, as functions of ``(spark, data_dir)``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    crc32,
    expr,
    inline,
    lit,
    lower,
    lpad,
    sha2,
    size,
    struct,
    when,
)

from holdfast.llm import (
    collocations,
    embedding_dedup,
    line_rules,
    packing,
    quality,
    repeats,
    simhash,
    url_filter,
)
from holdfast.llm.bpe import BytePairCodec
from holdfast.llm.chat import ChatFormatter, conversation_digests
from holdfast.llm.token_files import TokenFiles
from holdfast.llm.tokenizing import ID, FileTokenizer, tokenizer_path
from holdfast.sources.storage import scratch_path
from holdfast.sources.tables import read_table, read_texts

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"

# Grades derived from a document's two labels. Toxic is lowest because each abusive word lowers the score
# further, and only the lowest grade has no lower bound.
TOXIC, JUNK, CLEAN = range(3)

# The standard URL rules: (host, path prefix, verdict).
URL_RULES = [
    ("org", "/", url_filter.ALLOW),
    ("example.org", "/es/", url_filter.BLOCK),
    ("example.org", "/en/1", url_filter.BLOCK),
    ("com", "/fr/", url_filter.ALLOW),
    ("com", "/de/", url_filter.BLOCK),
]


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position, with a checksum instead of its ids."""
    return packing.pack(
        tokenize_into_pieces(read_texts(spark, data_dir, "documents")).drop("ids")
    )


def tokenize_into_pieces(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into pieces that fit in a sequence, each with a checksum of its token ids."""
    tokenizer = FileTokenizer(docs.sparkSession, tokenizer_path(BYTE_TOKENIZER))
    return packing.split_into_pieces(docs, tokenizer, end_id=0).selectExpr(
        "* EXCEPT (ids)", "crc32(ids) AS ids_crc32", "ids"
    )


def repeats_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate spans of 100 bytes or more, returning per-document removal counts and a digest of the remaining text."""
    return repeats.remove_repeated_spans(
        read_texts(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept) AS n_removed",
        "CAST(size(spans) AS bigint) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and of the decoded text."""
    codec = BytePairCodec(spark, tokenizer_path(BYTE_TOKENIZER))
    results = read_texts(spark, data_dir, "documents").select(
        "doc_id", codec.round_trip("text").alias("result")
    )
    return results.select("doc_id", "result.*").select(
        "doc_id",
        expr(f"length(ids) div {ID.itemsize} AS n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's host, path, longest matching standard rule, and verdict."""
    rule_array = array(*[struct(*map(lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1, numPartitions=1)
        .select(inline(rule_array))
        .toDF("host", "path", "verdict")
    )
    return url_filter.evaluate_urls(read_table(spark, data_dir, "pages"), rules)


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected grade, probability of being clean, and ``keep`` flag."""
    docs = read_texts(spark, data_dir, "documents")
    return fit_quality_from_labels(docs, data_dir).grade(docs, CLEAN)


def fit_quality_from_labels(docs: DataFrame, data_dir: str) -> quality.QualityModel:
    """Fit a model with the grades toxic, junk and clean to the labelled documents in ``docs``.

    A document gets the lowest grade implied by either label, and is clean only if both labels agree.
    """
    toxic = col("toxic")
    well_formed = col("quality")
    grade = (
        when(toxic == 1, TOXIC)
        .when(well_formed == 0, JUNK)
        .when((toxic == 0) & (well_formed == 1), CLEAN)
    )
    labels = read_table(docs.sparkSession, data_dir, "labels")
    return quality.fit_quality(docs, labels.select("doc_id", grade.alias("grade")))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component (Hamming distance <= 3 per edge)."""
    components = simhash.find_near_duplicates(read_texts(spark, data_dir, "documents"))
    return components.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as compressed token files, then read back each document's location, size and checksum."""
    files = TokenFiles(spark, scratch_path(spark, "token-files"))
    tokenizer = FileTokenizer(spark, tokenizer_path(WORD_TOKENIZER))
    files.write(read_table(spark, data_dir, "documents"), tokenizer, end_id=1)
    return files.documents().withColumn("ids_crc32", crc32("ids")).drop("ids")


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's neighbour count at cosine similarity >= 0.9, its component, and whether it is kept."""
    return embedding_dedup.find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings")
    )


def chat_round_trip(turns: DataFrame) -> DataFrame:
    """Format conversations with the standard template, decode them from their ids and masks, and return digests."""
    formatter = ChatFormatter(
        BytePairCodec(turns.sparkSession, tokenizer_path(BYTE_TOKENIZER))
    )
    return conversation_digests(formatter.read_back(formatter.format(turns)))


def top_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 strongest collocations of two to five words that occur at least 100 times."""
    return collocations.mine_collocations(read_texts(spark, data_dir, "documents"))


def line_rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's metrics and whether to keep it after removing lines repeated within its source."""
    verdicts = line_rules.evaluate_documents(read_texts(spark, data_dir, "documents"))
    return verdicts.withColumn(
        "n_removed_lines", size("removed_lines").cast("bigint")
    ).drop("removed_lines")
