"""Command-line entry point for running jobs directly or with ``spark-submit``."""

import argparse
import json
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from cellweave.plans import (
    alignments,
    atlas,
    containers,
    counting,
    expression,
    graphs,
    quality,
    replicates,
    screens,
    workflows,
)
from cellweave.session import build_session
from cellweave.streaming import jobs as streams

_MODULES = (
    alignments,
    counting,
    replicates,
    containers,
    quality,
    expression,
    screens,
    graphs,
    atlas,
    workflows,
    streams,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all job functions, keyed by name."""
    return {
        name: getattr(module, name) for module in _MODULES for name in module.__all__
    }


def _parse_setting(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected name=value, not {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def main(
    argv: Sequence[str] | None = None,
    known: Mapping[str, Callable[..., DataFrame]] | None = None,
) -> None:
    """Parse the command line and run the selected job from ``known``, which defaults to :func:`jobs`."""
    known = known or jobs()
    parser = argparse.ArgumentParser(
        prog="cellweave",
        formatter_class=argparse.RawDescriptionHelpFormatter,
        epilog="jobs:\n"
        + "\n".join(
            f"  {name}: {job.__doc__.splitlines()[0]}" for name, job in known.items()
        ),
    )
    parser.add_argument("job", choices=known, metavar="job")
    parser.add_argument("source", help="the folder of input tables")
    parser.add_argument(
        "settings",
        nargs="*",
        type=_parse_setting,
        metavar="name=value",
        help="arguments of the job",
    )
    parser.add_argument(
        "--result",
        help="store the job's main table at this Parquet path instead of showing its top",
    )
    args = parser.parse_intermixed_args(argv)

    result = known[args.job](build_session(), args.source, **dict(args.settings))
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=60)
