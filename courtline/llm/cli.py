"""Command-line interface for the corpus operators. Each command reads Parquet and writes a new output folder."""

from __future__ import annotations

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from courtline.llm import quality
from courtline.llm.decontamination import OverlapSettings, drop_contaminated
from courtline.llm.lexical_search import SearchIndex
from courtline.llm.licenses import scan_licenses
from courtline.llm.line_dedup import LineSettings, add_batch, remove_repeated_lines
from courtline.llm.packing import assemble_sequences, pack_documents
from courtline.llm.periodic_runs import RunSettings, collapse_runs
from courtline.llm.queries import SEQUENCE_TOKENS, SHARD_BYTES
from courtline.llm.sharding import write_shards
from courtline.llm.simhash import SimHashSettings, drop_near_duplicates
from courtline.llm.substring_dedup import PassageSettings, deduplicate_passages
from courtline.llm.suffix_dedup import SuffixSettings, remove_repeated_bytes
from courtline.llm.token_store import TokenStore
from courtline.llm.tokens import Encoding
from courtline.llm.url_filters import classify_pages
from courtline.session import build_session

_OPTIONS = {
    "input": {
        "required": True,
        "help": "documents (doc_id, text), pages (page_id, url, html) or items",
    },
    "output": {"required": True, "help": "folder to create"},
    "benchmark": {"required": True, "help": "items with item_id and text"},
    "rules": {
        "required": True,
        "help": "rules with action (allow or block), host and path",
    },
    "redirects": {"help": "redirects with source and target"},
    "tokenizer": {
        "required": True,
        "help": "tokenizer file, by absolute path or by its name in $TOKENIZER_DIR",
    },
    "end-id": {
        "required": True,
        "type": int,
        "help": "the token id that ends each document",
    },
    "plain-specials": {
        "action": "store_true",
        "help": "encode the spellings of special tokens as ordinary text",
    },
    "tokens": {"type": int, "default": SEQUENCE_TOKENS, "help": "length of a sequence"},
    "max-bytes": {"type": int, "default": SHARD_BYTES, "help": "most text in a shard"},
    "min-bytes": {
        "type": int,
        "default": SuffixSettings.min_bytes,
        "help": "shortest repeat to remove",
    },
    "min-words": {
        "type": int,
        "default": PassageSettings.min_words,
        "help": "shortest passage to remove",
    },
    "max-distance": {
        "type": int,
        "default": SimHashSettings.max_distance,
        "help": "most differing bits in a link",
    },
    "window-words": {
        "type": int,
        "default": OverlapSettings.window_words,
        "help": "shared words that contaminate",
    },
    "threshold": {
        "type": float,
        "default": PassageSettings.threshold,
        "help": "least similarity of a match",
    },
    "min-chars": {
        "type": int,
        "default": LineSettings.min_chars,
        "help": "shortest line to remove",
    },
    "min-documents": {
        "type": int,
        "default": LineSettings.min_documents,
        "help": "fewest holders of such a line",
    },
    "keep-first": {
        "action": "store_true",
        "help": "the smallest id keeps a line, not the largest",
    },
    "index": {"required": True, "help": "folder of the index"},
    "batch": {
        "required": True,
        "type": int,
        "help": "the number of this batch, from 0",
    },
    "top": {"type": int, "default": 10, "help": "documents per item"},
    "run-words": {
        "type": int,
        "default": RunSettings.min_words,
        "help": "shortest run",
    },
    "repeats": {
        "type": int,
        "default": RunSettings.min_repeats,
        "help": "fewest periods in a run",
    },
}


def _report_quality(docs: DataFrame, args: Namespace) -> None:
    """Write the quality rule results and the impact of each rule in each policy."""
    quality.write_quality_report(docs, args.output)


def _filter_urls(pages: DataFrame, args: Namespace) -> None:
    """Classify each page as allowed or blocked based on its URL and alias URLs."""
    read = pages.sparkSession.read.parquet
    classify_pages(
        pages, read(args.rules), read(args.redirects) if args.redirects else None
    ).write.parquet(args.output)


def _scan_licenses(docs: DataFrame, args: Namespace) -> None:
    """Detect the licences declared in each document."""
    scan_licenses(docs, threshold=args.threshold).write.parquet(args.output)


def _decontaminate(docs: DataFrame, args: Namespace) -> None:
    """Drop documents that contain benchmark text."""
    items = docs.sparkSession.read.parquet(args.benchmark)
    drop_contaminated(docs, items, OverlapSettings(args.window_words)).write.parquet(
        args.output
    )


def _dedup_documents(docs: DataFrame, args: Namespace) -> None:
    """Keep one document from each cluster of near duplicates."""
    drop_near_duplicates(
        docs, SimHashSettings(max_distance=args.max_distance)
    ).write.parquet(args.output)


def _dedup_passages(docs: DataFrame, args: Namespace) -> None:
    """Remove passages that have a near duplicate in an earlier document."""
    settings = PassageSettings(args.min_words, threshold=args.threshold)
    deduplicate_passages(docs, settings).write.parquet(args.output)


def _dedup_bytes(docs: DataFrame, args: Namespace) -> None:
    """Remove byte ranges that have an exact duplicate in an earlier document."""
    remove_repeated_bytes(docs, SuffixSettings(args.min_bytes)).write.parquet(
        args.output
    )


def _build_line_settings(args: Namespace) -> LineSettings:
    return LineSettings(args.min_chars, args.min_documents, args.keep_first)


def _dedup_lines(docs: DataFrame, args: Namespace) -> None:
    """Remove lines that are duplicated across many documents."""
    remove_repeated_lines(docs, _build_line_settings(args)).write.parquet(args.output)


def _dedup_new_lines(docs: DataFrame, args: Namespace) -> None:
    """Add a batch to a persistent line index and remove its lines that occur in many indexed documents."""
    add_batch(docs, args.index, args.batch, _build_line_settings(args)).write.parquet(
        args.output
    )


def _collapse_runs(docs: DataFrame, args: Namespace) -> None:
    """List the periodic runs in each document and collapse each run to its first period."""
    collapse_runs(docs, RunSettings(args.run_words, args.repeats)).write.parquet(
        args.output
    )


def _build_search_index(docs: DataFrame, args: Namespace) -> None:
    """Index the documents for ranked search."""
    SearchIndex(docs.sparkSession, args.output).write(docs)


def _search(items: DataFrame, args: Namespace) -> None:
    """Find the indexed documents that best match each query (item_id, text)."""
    SearchIndex(items.sparkSession, args.index).search(items, args.top).write.parquet(
        args.output
    )


def _shard(docs: DataFrame, args: Namespace) -> None:
    """Write the documents to size-bounded shards."""
    write_shards(docs, args.output, args.max_bytes)


def _load_encoding(args: Namespace) -> Encoding:
    return Encoding.from_file(
        args.tokenizer, args.end_id, plain_specials=args.plain_specials
    )


def _pack(docs: DataFrame, args: Namespace) -> None:
    """Tokenise the documents and pack them into training sequences."""
    assemble_sequences(
        pack_documents(docs, _load_encoding(args), args.tokens)
    ).write.parquet(args.output)


def _store_tokens(docs: DataFrame, args: Namespace) -> None:
    """Tokenise the documents and write binary shards with a per-document index."""
    TokenStore(docs.sparkSession, args.output).write(docs, _load_encoding(args))


_COMMANDS: dict[str, tuple[Callable[[DataFrame, Namespace], None], str]] = {
    "quality": (_report_quality, ""),
    "urls": (_filter_urls, "rules redirects"),
    "licenses": (_scan_licenses, "threshold"),
    "decontaminate": (_decontaminate, "benchmark window-words"),
    "dedup-documents": (_dedup_documents, "max-distance"),
    "dedup-passages": (_dedup_passages, "min-words threshold"),
    "dedup-bytes": (_dedup_bytes, "min-bytes"),
    "dedup-lines": (_dedup_lines, "min-chars min-documents keep-first"),
    "dedup-new-lines": (
        _dedup_new_lines,
        "index batch min-chars min-documents keep-first",
    ),
    "collapse-runs": (_collapse_runs, "run-words repeats"),
    "build-search-index": (_build_search_index, ""),
    "search": (_search, "index top"),
    "shard": (_shard, "max-bytes"),
    "pack": (_pack, "tokenizer end-id plain-specials tokens"),
    "store-tokens": (_store_tokens, "tokenizer end-id plain-specials"),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected subcommand."""
    parser = ArgumentParser(prog="courtline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(handler=handler)
        for option in ("input", "output", *options.split()):
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    args = parser.parse_args(argv)
    args.handler(
        (SparkSession.getActiveSession() or build_session()).read.parquet(args.input),
        args,
    )
