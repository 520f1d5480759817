"""Reading row images: JSON text in the change log, typed columns out.

Images are parsed once into Spark's variant type.  Variant keeps every digit
of a decimal, converts quoted numbers on cast, and ``try_variant_get`` yields
NULL instead of failing when a value does not convert, so one parse serves
every field of a row and dirty payloads never stop a job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from changelake.spec import TableSpec


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_image(image: Column | str) -> Column:
    """Variant of a JSON image; NULL when the text is NULL or not exactly one JSON value.

    The parser ignores whatever follows a value.  An object whose first closing brace
    ends the text, as in nearly all images, has nothing after it and is parsed as it is.
    """
    c = _col(image)
    plain = F.startswith(c, F.lit("{")) & (F.instr(c, "}") == F.length(F.rtrim(c)))
    return F.when(plain, F.try_parse_json(c)).otherwise(_parse_alone(c))


def _parse_alone(c: Column) -> Column:
    """The value that is all of the text, read as the only element of an array.

    Text with a closing bracket could end that array early and must also parse as a
    field of an object.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), c, F.lit("]")))
    single = F.try_variant_get(wrapped, "$[1]", "variant").isNull()
    closed = F.try_parse_json(F.concat(F.lit('{"v":'), c, F.lit("}"))).isNotNull()
    return F.when(single & (~F.contains(c, F.lit("]")) | closed), F.try_variant_get(wrapped, "$[0]", "variant"))


def field_path(field: str) -> str:
    """The variant path of a top-level field, quoted so any field name is safe."""
    escaped = field.replace("\\", "\\\\").replace("'", "\\'")
    return f"$['{escaped}']"


def typed_field(variant: Column, field: str, data_type: str) -> Column:
    """One top-level field cast to ``data_type``; NULL when absent or not convertible."""
    return F.try_variant_get(variant, field_path(field), data_type)


def field_text(variant: Column, field: str) -> Column:
    """A top-level field as text: strings unquoted, numbers in decimal notation,
    nested values as JSON; NULL for JSON null or a missing field."""
    return F.try_variant_get(variant, field_path(field), "string")


def is_json_object(image: Column | str) -> Column:
    """True when the text is exactly one valid JSON object."""
    c = _col(image)
    return F.coalesce(c.rlike(r"^\s*\{") & parse_image(c).isNotNull(), F.lit(False))


def plain_number(value: Column) -> Column:
    """A variant with a number that was written with an exponent as a decimal; others as they are."""
    number = F.try_variant_get(value, "$", "decimal(38,12)").cast("variant")
    return F.when(F.schema_of_variant(value) == "DOUBLE", number).otherwise(value)


def image_fields(image: Column | str) -> Column:
    """Top-level fields of an image as a map of variants; NULL unless it is a JSON object."""
    return F.try_variant_get(parse_image(image), "$", "map<string,variant>")


def canonical_image(image: Column | str) -> Column:
    """JSON text that is the same for images with the same values; NULL unless the image is a JSON object.

    Fields come in the order of their names, without spaces, and numbers without needless
    zeros.  A number written with an exponent is read as a decimal.
    """
    c = _col(image)
    fields = F.try_variant_get(parse_image(c), "$", "map<string,variant>")
    exponent = F.regexp_like(c, F.lit("[0-9][eE][-+]?[0-9]"))
    text = F.when(exponent, F.to_json(F.transform_values(fields, lambda _, v: plain_number(v)))).otherwise(F.to_json(parse_image(c)))
    return F.when(is_json_object(c), text)


def keep_fields(image: Column | str, names: list[str]) -> Column:
    """The image with only those of ``names`` that it has; NULL unless it is a JSON object."""
    fields = F.try_variant_get(parse_image(image), "$", "map<string,variant>")
    return F.when(is_json_object(image), F.to_json(F.map_filter(fields, lambda name, _: name.isin(names))))


def image_columns(variant: Column, spec: TableSpec) -> list[Column]:
    """The latest-state columns of ``spec`` read from a parsed image."""
    return [typed_field(variant, name, dtype).alias(name) for name, dtype in spec.columns]
