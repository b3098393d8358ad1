"""Typed accessors for the JSON fields extracted by `parse_json_records`."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from furrow.functions.conditions import first_matching_label

_NO_TYPE = "NONE"

# Variant types for each kind of JSON value. An integer has no fraction or exponent and fits in 64 bits.
_VARIANT_TYPES = {
    "missing": [_NO_TYPE],
    "null": ["VOID"],
    "string": ["STRING"],
    "integer": ["BIGINT"],
    "number": ["BIGINT", "DECIMAL", "DOUBLE"],
    "boolean": ["BOOLEAN"],
    "object": ["OBJECT"],
    "array": ["ARRAY"],
}


@dataclass(frozen=True)
class JsonField:
    """A top-level field of a parsed payload, stored in the columns `<name>_type` and `<name>_text`."""

    name: str

    def columns_from(self, value: Column) -> dict[str, Column]:
        """Build the type and text columns from a variant, which is null when the field is missing."""
        # Strip the type parameters from OBJECT<...> and DECIMAL(...).
        type_name = F.substring_index(
            F.substring_index(F.schema_of_variant(value), "<", 1), "(", 1
        )
        return {
            f"{self.name}_type": F.coalesce(type_name, F.lit(_NO_TYPE)),
            f"{self.name}_text": value.cast("string"),
        }

    def is_kind(self, *kinds: str) -> Column:
        """Check whether the field's JSON type is one of `kinds`; never null.

        Valid kinds are 'missing', 'null', 'string', 'number', 'integer', 'boolean', 'object' and 'array'.
        """
        return F.col(f"{self.name}_type").isin(
            [name for kind in kinds for name in _VARIANT_TYPES[kind]]
        )

    def kind_among(self, *kinds: str) -> Column:
        """Return the first of `kinds` that matches the field's JSON type, or 'other' if none does."""
        return first_matching_label(
            {kind: self.is_kind(kind) for kind in kinds}, otherwise="other"
        )

    @property
    def text(self) -> Column:
        """The unquoted value for strings, or JSON text for other types; null for a null or missing field."""
        return F.col(f"{self.name}_text")

    @property
    def string(self) -> Column:
        """The field's value if it is a JSON string, else null."""
        return F.when(self.is_kind("string"), self.text)

    @property
    def integer(self) -> Column:
        """The field's value as a long if it is a JSON integer, else null."""
        return F.when(self.is_kind("integer"), self.text.try_cast("long"))

    def number(self, sql_type: str) -> Column:
        """Cast the field to `sql_type`; null if it is not a JSON number or is out of range."""
        return F.when(self.is_kind("number"), self.text.try_cast(sql_type))
