"""Extract typed values from mixed-type JSON arrays.

Spark can read any JSON value as a string, but that makes ``123`` and ``"123"`` indistinguishable. Variants
preserve the type at about twice the cost. Instead, ``mark_strings`` prefixes every JSON string with a space
before parsing. An element parsed this way is called a token; its first character identifies its JSON type.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    lit,
    ltrim,
    replace,
    rint,
    rtrim,
    substr,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegralType,
    StringType,
)

from aerolake.functions.numeric import finite

STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

_TYPE_BY_FIRST_CHARACTER = {
    " ": "string",
    "[": "array",
    "{": "object",
    "t": "boolean",
    "f": "boolean",
}


def mark_strings(document: Column) -> Column:
    """Prefix every string in a JSON document with a space, including keys.

    Escaped backslashes and quotes are first rewritten as Unicode escapes, so every remaining quote is a
    delimiter. The parser ignores the space added after a closing quote.
    """
    for old, new in (("\\\\", "\\u005c"), ('\\"', "\\u0022"), ('"', '" ')):
        document = replace(document, lit(old), lit(new))
    return document


def is_string(token: Column) -> Column:
    """Check whether a token represents a JSON string."""
    return token.startswith(" ")


def json_type(token: Column) -> Column:
    """Return a token's JSON type: ``null``, ``string``, ``array``, ``object``, ``boolean`` or ``number``."""
    type_expr = when(token.isNull(), "null")
    for prefix, type_name in _TYPE_BY_FIRST_CHARACTER.items():
        type_expr = type_expr.when(token.startswith(prefix), type_name)
    return type_expr.otherwise("number")


def cast_token(token: Column, data_type: DataType) -> Column:
    """Cast a token to ``data_type``, returning null if the conversion fails.

    Accepts quoted numbers and integer-valued doubles such as ``5.0``. This is stricter than Spark's cast,
    which accepts ``NaN`` and ``3D`` as doubles, ``5.5`` as an integer and ``no`` as a boolean.
    """
    if isinstance(data_type, StringType):
        is_scalar = ~token.startswith("[") & ~token.startswith("{")
        return when(is_string(token), substr(token, lit(2))).when(is_scalar, token)
    if isinstance(data_type, BooleanType):
        return when(ltrim(token) == "false", False).when(ltrim(token) == "true", True)
    if isinstance(data_type, DoubleType):
        # The cast allows one type suffix after a number. Appending it rejects words and already suffixed values.
        return finite(concat(rtrim(token), lit("d")).try_cast(data_type))
    if isinstance(data_type, IntegralType):
        number = cast_token(token, DoubleType())
        int_value = when(
            F.abs(number) < 2.0**53, number.try_cast(data_type)
        ).otherwise(token.try_cast(data_type))
        return when(number == rint(number), int_value)
    if isinstance(data_type, ArrayType):
        # Bind the parsed items to a lambda variable through a single-element array, so they are parsed only once.
        parsed = array(from_json(when(token.startswith("["), token), "array<string>"))
        return transform(
            parsed, lambda items: _cast_token_array(items, data_type.elementType)
        )[0]
    raise TypeError(f"no conversion from JSON to {data_type.simpleString()}")


def _cast_token_array(tokens: Column, element_type: DataType) -> Column:
    all_castable = forall(
        tokens,
        lambda token: token.isNull() | cast_token(token, element_type).isNotNull(),
    )
    return when(
        all_castable, transform(tokens, lambda token: cast_token(token, element_type))
    )
