"""Load the metadata that configures how each source file is read, validated and partitioned."""

from dataclasses import dataclass
from pathlib import Path
from typing import Any

import yaml

from takerate.operators.checks import Check, create_check
from takerate.sources.delimited import DELIMITER

DEFAULT_METADATA = Path(__file__).with_name("source_files.yml")
SETTINGS = {"delimiter", "multiline", "partition", "validations"}


@dataclass(frozen=True)
class SourceFile:
    """Ingestion settings for one source file."""

    name: str
    delimiter: str = DELIMITER
    multiline: bool = True
    partition_column: str | None = None
    partition_by_day: bool = False
    checks: tuple[Check, ...] = ()


def _parse_source_file(name: str, config: dict[str, Any]) -> SourceFile:
    if unknown_keys := sorted(set(config) - SETTINGS):
        raise ValueError(f"unknown settings for {name}: {', '.join(unknown_keys)}")
    partition_config = config.get("partition") or {}
    # YAML parses an unquoted null as None; in a list of checks it can only mean the null check.
    checks = tuple(
        create_check(
            check_type or "null", *(column.strip() for column in columns.split(","))
        )
        for columns, check_types in (config.get("validations") or {}).items()
        for check_type in check_types
    )
    return SourceFile(
        name=name,
        delimiter=config.get("delimiter") or DELIMITER,
        multiline=config.get("multiline", True),
        partition_column=partition_config.get("column"),
        partition_by_day=partition_config.get("type") == "date",
        checks=checks,
    )


def read_metadata(path: str | Path = DEFAULT_METADATA) -> dict[str, SourceFile]:
    """Load source file definitions from a YAML file, keyed by name."""
    configs = yaml.safe_load(Path(path).read_text(encoding="utf-8"))
    return {
        name: _parse_source_file(name, config or {}) for name, config in configs.items()
    }
