"""Reading model outputs written as JSON text.

A logged prediction looks like ``{"class":"1","probability":{"0":0.3,"1":0.7}}``;
key order and white space vary and the class may be a string or a number.
The text is parsed once into a VARIANT (``try_parse_json`` gives null for
text that is not valid JSON, e.g. cut off), and fields are read from it with
typed paths. Everything stays a JVM-side expression.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PREDICTION_TYPE = "struct<class:string,probability:map<string,double>>"
PROBABILITY_TOLERANCE = 1e-6


def parsed(text: Column) -> Column:
    return F.try_parse_json(text)


def class_text(variant: Column) -> Column:
    """The class member as text ('1' for both "1" and 1), null when absent."""
    return F.try_variant_get(variant, "$.class", "string")


def class_int(variant: Column) -> Column:
    return F.try_variant_get(variant, "$.class", "int")


def probability(variant: Column, label: str) -> Column:
    """probability.<label> as a double equal to its written decimal, null when absent."""
    return F.try_variant_get(variant, f'$.probability["{label}"]', "double")


def rejection_reason(text: Column) -> Column:
    """Why a logged output is unusable, or null when it is valid.

    First match wins: 'null', 'unparseable', 'incomplete' (class or a
    probability missing), 'inconsistent' (probabilities do not sum to 1
    within 1e-6, or the class is not 0 or 1).
    """
    v = parsed(text)
    p0, p1 = probability(v, "0"), probability(v, "1")
    cls = class_int(v)
    return (
        F.when(text.isNull(), F.lit("null"))
        .when(v.isNull(), F.lit("unparseable"))
        .when(class_text(v).isNull() | p0.isNull() | p1.isNull(), F.lit("incomplete"))
        .when(
            (F.abs(p0 + p1 - F.lit(1.0)) > F.lit(PROBABILITY_TOLERANCE)) | cls.isNull() | ~cls.isin(0, 1),
            F.lit("inconsistent"),
        )
    )
