"""CLI commands that apply one operator to a Parquet table and output the resulting models, texts or archives."""

from pyspark.sql import SparkSession

from loanloom.cli.options import (
    OUTPUT_OPTION,
    RESULT_OPTIONS,
    Args,
    CommandGroup,
    deliver,
    option,
)
from loanloom.llm import (
    decontamination,
    line_dedup,
    near_duplicates,
    packing,
    ppm,
    quality,
    substring_dedup,
    url_filter,
    warc,
)
from loanloom.llm.language_id import LanguageIdentifier
from loanloom.runtime.filesystem import StoragePath

commands = CommandGroup()

_DOCUMENTS_OPTION = option(
    "--documents", required=True, help="Parquet table of doc_id and text"
)
_PAGES_OPTION = option(
    "--pages", required=True, help="Parquet table of page_id, url and html"
)
_MODEL_OPTION = option(
    "--model", required=True, help="the output of the training command"
)


@commands.command(
    _DOCUMENTS_OPTION,
    option(
        "--labels", required=True, help="Parquet table of doc_id and quality, 1 or 0"
    ),
    option(
        "--stratum",
        default="lang",
        help="the column for each of whose values the guarantee holds",
    ),
    option(
        "--false-rejection",
        type=float,
        default=quality.FalseRejectionBound.false_rejection,
    ),
    option("--confidence", type=float, default=quality.FalseRejectionBound.confidence),
    option(
        "--cutoffs",
        action="store_true",
        help="give each stratum's cutoffs and their evidence, not the documents",
    ),
    *RESULT_OPTIONS,
)
def filter_quality(spark: SparkSession, args: Args) -> None:
    """Keep the documents that pass the base quality rules and the cutoffs calibrated on the labels."""
    docs_df = spark.read.parquet(args.documents)
    labels_df = spark.read.parquet(args.labels)
    rejection_bound = quality.FalseRejectionBound(args.false_rejection, args.confidence)
    if args.cutoffs:
        deliver(
            quality.calibrate_cutoffs(
                quality.compute_quality_metrics(docs_df, args.stratum),
                labels_df,
                rejection_bound,
            ),
            args,
        )
    else:
        deliver(
            quality.drop_low_quality(docs_df, labels_df, args.stratum, rejection_bound),
            args,
        )


@commands.command(
    _DOCUMENTS_OPTION,
    option(
        "--min-chars",
        type=int,
        default=line_dedup.MIN_CHARS,
        help="shorter lines always stay",
    ),
    option(
        "--min-documents",
        type=int,
        default=line_dedup.MIN_DOCUMENTS,
        help="this many make a line common",
    ),
    *RESULT_OPTIONS,
)
def remove_common_lines(spark: SparkSession, args: Args) -> None:
    """Deduplicate lines shared by many documents, keeping each only in the last document that contains it."""
    docs_df = spark.read.parquet(args.documents)
    deliver(
        line_dedup.without_common_lines(docs_df, args.min_chars, args.min_documents),
        args,
    )


@commands.command(
    _DOCUMENTS_OPTION,
    option("--shingle-words", type=int, default=near_duplicates.SHINGLE_WORDS),
    option(
        "--percent",
        type=int,
        default=near_duplicates.SIMILARITY_PERCENT,
        help="the similarity that links",
    ),
    option(
        "--links",
        action="store_true",
        help="give each document's group and number of links, and drop none",
    ),
    *RESULT_OPTIONS,
)
def drop_near_duplicates(spark: SparkSession, args: Args) -> None:
    """Drop exact and near duplicates, keeping the document with the smallest id in each group."""
    docs_df = spark.read.parquet(args.documents)
    similarity_args = (args.shingle_words, args.percent)
    if args.links:
        groups_df = near_duplicates.group_near_duplicates(
            docs_df, *similarity_args, count_links=True
        )
        deliver(groups_df.select("doc_id", "component_id", "n_links"), args)
    else:
        deliver(near_duplicates.drop_near_duplicates(docs_df, *similarity_args), args)


@commands.command(
    _DOCUMENTS_OPTION,
    option("--benchmark", required=True, help="Parquet table of item_id and text"),
    option("--window-words", type=int, default=decontamination.WINDOW_WORDS),
    option(
        "--spans",
        action="store_true",
        help="give the quoting documents with their spans of words and items",
    ),
    *RESULT_OPTIONS,
)
def decontaminate(spark: SparkSession, args: Args) -> None:
    """Drop the documents that contain text from a benchmark item."""
    inputs = (
        spark.read.parquet(args.documents),
        spark.read.parquet(args.benchmark),
        args.window_words,
    )
    if args.spans:
        contaminated_df = decontamination.find_contamination(*inputs).filter(
            "n_hit > 0"
        )
        deliver(contaminated_df.select("doc_id", "spans", "item_ids"), args)
    else:
        deliver(decontamination.drop_contaminated(*inputs), args)


@commands.command(
    _DOCUMENTS_OPTION,
    option("--tokenizer", required=True, help="JSON definition of a tokenizer"),
    option(
        "--end-id",
        type=int,
        required=True,
        help="the token that closes each document and pads the last sequence",
    ),
    option("--sequence-tokens", type=int, default=packing.SEQUENCE_TOKENS),
    *RESULT_OPTIONS,
)
def pack(spark: SparkSession, args: Args) -> None:
    """Tokenize the documents and pack them into fixed-length training sequences, recording their boundaries."""
    docs_df = spark.read.parquet(args.documents)
    pieces_df = packing.pack_documents(
        docs_df, args.tokenizer, args.end_id, args.sequence_tokens
    )
    deliver(
        packing.assemble_sequences(pieces_df, args.end_id, args.sequence_tokens), args
    )


@commands.command(_DOCUMENTS_OPTION, OUTPUT_OPTION)
def train_language_id(spark: SparkSession, args: Args) -> None:
    """Train the language identifier on the documents that have a lang label, and save it."""
    LanguageIdentifier.fit(spark.read.parquet(args.documents)).save(spark, args.output)


@commands.command(
    _DOCUMENTS_OPTION,
    _MODEL_OPTION,
    option("--spans", action="store_true", help="label runs of bytes"),
    *RESULT_OPTIONS,
)
def label_languages(spark: SparkSession, args: Args) -> None:
    """Predict each document's language with a saved language identifier."""
    identifier = LanguageIdentifier.load(spark, args.model)
    docs_df = spark.read.parquet(args.documents)
    deliver(
        identifier.label_spans(docs_df) if args.spans else identifier.predict(docs_df),
        args,
    )


@commands.command(
    _DOCUMENTS_OPTION,
    option("--order", type=int, default=ppm.ORDER, help="bytes of context"),
    OUTPUT_OPTION,
)
def train_ppm(spark: SparkSession, args: Args) -> None:
    """Train a byte-level PPM language model on trusted documents, and save it."""
    ppm.train_ppm(spark.read.parquet(args.documents), args.order, save_to=args.output)


@commands.command(_DOCUMENTS_OPTION, _MODEL_OPTION, *RESULT_OPTIONS)
def score_texts(spark: SparkSession, args: Args) -> None:
    """Compute each document's log10 probability and bits per byte under a saved language model."""
    scores_df = ppm.load_ppm(spark, args.model).score(
        spark.read.parquet(args.documents)
    )
    deliver(
        scores_df.selectExpr(
            "doc_id", "log_prob", "-log_prob / log10(2) / n_events AS bits_per_byte"
        ),
        args,
    )


@commands.command(
    _PAGES_OPTION,
    option(
        "--rules",
        required=True,
        help="text file of lines like 'block *.example.org/**'",
    ),
    option(
        "--otherwise",
        choices=(url_filter.ALLOW, url_filter.BLOCK),
        default=url_filter.ALLOW,
    ),
    *RESULT_OPTIONS,
)
def judge_urls(spark: SparkSession, args: Args) -> None:
    """Allow or block each page according to the first rule in the rules file that matches its URL."""
    rules = url_filter.parse_rules(StoragePath(spark, args.rules).read_text())
    deliver(
        url_filter.apply_url_rules(
            spark.read.parquet(args.pages), rules, args.otherwise
        ),
        args,
    )


@commands.command(
    _DOCUMENTS_OPTION,
    option("--window-bytes", type=int, default=substring_dedup.WINDOW_BYTES),
    *RESULT_OPTIONS,
)
def remove_repeats(spark: SparkSession, args: Args) -> None:
    """Remove substrings that already appear in a document with a smaller id."""
    deliver(
        substring_dedup.remove_repeats(
            spark.read.parquet(args.documents), args.window_bytes
        ),
        args,
    )


@commands.command(
    _PAGES_OPTION,
    option(
        "--date", default=warc.WarcSettings.date, help="the WARC-Date of all records"
    ),
    option(
        "--file-bytes",
        type=int,
        default=warc.WarcSettings.file_bytes,
        help="most compressed bytes in a file",
    ),
    OUTPUT_OPTION,
)
def write_warc(spark: SparkSession, args: Args) -> None:
    """Archive pages as WARC files with a manifest."""
    settings = warc.WarcSettings(args.date, file_bytes=args.file_bytes)
    warc.write_warc(spark.read.parquet(args.pages), args.output, settings)


@commands.command(
    option("--archive", required=True, help="the output of write-warc"), *RESULT_OPTIONS
)
def read_warc(spark: SparkSession, args: Args) -> None:
    """Read the records of a WARC archive into a table."""
    deliver(warc.read_warc(spark, args.archive), args)
