"""Operations on large text corpora: cleaning, de-duplication, scoring and tokenizing."""

from starmart._udf import ship_by_value

ship_by_value(__name__)
