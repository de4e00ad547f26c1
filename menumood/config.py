"""Job configuration: input and output paths and file options."""

import dataclasses
import tomllib
from collections.abc import Mapping, Sequence
from pathlib import Path


@dataclasses.dataclass(frozen=True)
class Config:
    """Paths and file options for a deployment; see ``menumood.example.toml`` for each setting."""

    sales: str
    posts: str
    enriched: str
    enriched_format: str = "csv"
    reports: str = "reports"
    ingested: str | None = None
    lexicon: str | None = None
    selections: str | None = None
    date_formats: Sequence[str] = ()
    extra_columns: Mapping[str, str] | None = None
    keep_all_columns: bool = False
    infer_types: bool = False
    detect_date_order: bool = False
    match_phrases: bool = False
    multiline: bool = True

    @property
    def keeps_undeclared(self) -> bool:
        """Whether undeclared sales columns are passed through to the enriched table."""
        return self.keep_all_columns or self.infer_types

    @classmethod
    def load(cls, file: str | Path) -> "Config":
        """Load the configuration from a TOML file whose keys match the field names."""
        settings = tomllib.loads(Path(file).read_text(encoding="utf-8"))
        fields = dataclasses.fields(cls)
        unknown_keys = settings.keys() - {field.name for field in fields}
        required_keys = {
            field.name for field in fields if field.default is dataclasses.MISSING
        }
        for problem, keys in (
            ("unknown", unknown_keys),
            ("missing", required_keys - settings.keys()),
        ):
            if keys:
                raise ValueError(
                    f"{file}: {problem} settings: {', '.join(sorted(keys))}"
                )
        return cls(**settings)
