"""Synthetic labelled sentences for bootstrapping a PII model when no annotated data is available.

Each sentence consists of a prefix, a value and a suffix. Values are generated from templates with these placeholders:
``#`` for a digit, ``?`` for an uppercase letter, ``~`` for a hex digit, ``*`` for a lowercase letter, ``!`` for a Luhn
check digit and ``==`` for IBAN check digits. The same templates also appear with non-PII prefixes as negative examples,
which forces the model to learn from context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierworks.llm.frames import let
from tierworks.llm.pii import PASSES_LUHN, PASSES_MOD_97

# Alternatives are separated by ``|``.
_NEUTRAL_PREFIXES = (
    "|and then |It was |see also |Details: |und dann |voici |como |the list has "
)
_IDENTIFIER_PREFIXES = (
    "Order |invoice no. |Ticket #|tracking code |serial |part number |ref: |SKU |build "
)
_NON_PII_PREFIXES = f"{_NEUTRAL_PREFIXES}|{_IDENTIFIER_PREFIXES}"
_SUFFIXES = "|.|, thanks| for now.| and more| (since May)|\nNext line| oder so"

_UNAMBIGUOUS_PHONES = "###-###-####|(###) ###-####|###.###.####|0# ## ## ## ##|+## ###/#######|+1 (###) ###-####"
_AMBIGUOUS_PHONES = (
    "##########|0### #######|### ### ###|###-####|0###/######|### ### ####"
)
_CARDS = "4###.####.####.###!|5###/####/####/###!|4##############!|5### #### #### ###!|3###-####-####-###!"
_LONG_NUMBERS = "################|#### #### #### ####|####-####-####-####"
_IBANS = "DE== #### #### #### #### ##|GB==????##############|ES==####################"
_IPV6_ADDRESSES = (
    "2001:db8:~~~~:~~~:~~~~:~~:~~~~:~~~~|2001:db8::~~~~:~~#|fe80::~~~~:~~~~"
)
_OBFUSCATED_EMAILS = "**** [at] ***** [dot] com|*.*****(at)****.org|***** at **** dot net|****## @ *****.de|***(at)***(dot)**"
_DATES = "19##-0#-1#|1#.0#.19##|0#/2#/19##|20##-1#-0#|#/#/19##"
_CODES = "?########|??#######|?#######"

# Each entry is (PII kind, prefixes, value templates). The kind is None for negative examples.
TEMPLATE_FAMILIES = (
    (
        "phone",
        f"{_NEUTRAL_PREFIXES}|Call |Tel. |phone: ",
        f"{_UNAMBIGUOUS_PHONES}|+## ## #### ####|+###########",
    ),
    (
        "phone",
        "Call me on |Tel. |phone: |mobile |Fax |Handy: |appelez le |llame al ",
        _AMBIGUOUS_PHONES,
    ),
    (
        None,
        _NON_PII_PREFIXES,
        f"{_AMBIGUOUS_PHONES}|19##-19##|## ## ##|#######|########|######",
    ),
    (
        None,
        _IDENTIFIER_PREFIXES,
        "###-###-####|###.###.####|###-##-####|978-#-###-#####-#",
    ),
    ("card", f"{_NEUTRAL_PREFIXES}|Card |Visa: ", _CARDS),
    (
        "card",
        "credit card |Card number: |my Visa is |Kreditkarte |carte |tarjeta ",
        _LONG_NUMBERS,
    ),
    (None, _NON_PII_PREFIXES, f"{_LONG_NUMBERS}|#############"),
    ("iban", f"{_NEUTRAL_PREFIXES}|IBAN |account: ", _IBANS),
    (None, _NON_PII_PREFIXES, "??## #### #### ####|??##????########|??##############"),
    ("national_id", f"{_NEUTRAL_PREFIXES}|SSN |social security no. ", "###-##-####"),
    (
        "national_id",
        "SSN: |social security number |taxpayer |national id ",
        "#########|### ## ####",
    ),
    (None, _NON_PII_PREFIXES, "#########|### ## ####"),
    ("passport", "Passport |passport no. |Reisepass: |passeport |pasaporte ", _CODES),
    (None, _NON_PII_PREFIXES, _CODES),
    (
        "birth_date",
        "born |Date of birth: |DOB |geboren am |date de naissance |nacida el ",
        _DATES,
    ),
    (
        None,
        f"{_NEUTRAL_PREFIXES}|released |updated on |due |version ",
        f"{_DATES}|#.#.#|#.##.#",
    ),
    ("ip", f"{_NEUTRAL_PREFIXES}|login from |IP ", _IPV6_ADDRESSES),
    (
        None,
        f"{_NEUTRAL_PREFIXES}|at |server time |ratio ",
        "##:##:##|#:##:##|##:##:##:##",
    ),
    (
        None,
        "total $|about |sum: |€ ",
        "###.###.### EUR|## ### ### km|#######.## USD|###.###.###.###",
    ),
    ("email", f"{_NEUTRAL_PREFIXES}|write to |Mail: ", _OBFUSCATED_EMAILS),
    (
        None,
        _NEUTRAL_PREFIXES,
        "look at the dot *****|**** at each dot ******|#x @ #.##|stop at every dot and",
    ),
)


def generate_example_sentences(spark: SparkSession, num_rows: int = 6000) -> DataFrame:
    """Generate rows of ``text`` and ground-truth ``spans`` deterministically, cycling through the template families."""
    families_sql = ", ".join(
        f"array({kind or ''!r}, {prefixes!r}, {templates!r})"
        for kind, prefixes, templates in TEMPLATE_FAMILIES
    )
    families = spark.range(num_rows).selectExpr(
        "id", f"array({families_sql})[int(id % {len(TEMPLATE_FAMILIES)})] AS family"
    )
    sentence_parts = families.selectExpr(
        "id",
        "nullif(family[0], '') AS kind",
        *(
            _random_choice(*args)
            for args in (
                ("family[1]", "lead"),
                ("family[2]", "shape"),
                (repr(_SUFFIXES), "tail"),
            )
        ),
    )

    random_int_sql = "pmod(xxhash64(id, place), {})".format
    char_sql = f"""CASE sign WHEN '#' THEN CAST({random_int_sql(10)} AS STRING) WHEN '?' THEN chr(65 + {random_int_sql(26)})
        WHEN '~' THEN lower(hex({random_int_sql(16)})) WHEN '*' THEN chr(97 + {random_int_sql(26)}) ELSE sign END"""
    with_check_digits_sql = f"""CASE WHEN contains(draft, '!') THEN {_fill_check_digits("!", PASSES_LUHN)}
        WHEN contains(draft, '==') THEN {_fill_check_digits("==", PASSES_MOD_97)} ELSE draft END"""
    value_sql = let(
        "draft",
        f"array_join(transform(split(shape, ''), (sign, place) -> {char_sql}), '')",
        with_check_digits_sql,
    )
    span_sql = "named_struct('kind', kind, 'start', length(lead), 'end', length(lead || filled))"
    return sentence_parts.selectExpr("*", f"{value_sql} AS filled").selectExpr(
        "lead || filled || tail AS text",
        f"filter(array({span_sql}), span -> span.kind IS NOT NULL) AS spans",
    )


def _random_choice(choices_sql: str, alias: str) -> str:
    selected_sql = let(
        "choices",
        f"split({choices_sql}, '[|]')",
        f"choices[pmod(hash(id, '{alias}'), size(choices))]",
    )
    return f"{selected_sql} AS {alias}"


def _fill_check_digits(placeholder: str, is_valid_sql: str) -> str:
    """Return SQL that replaces ``placeholder`` in ``draft`` with the lowest digits that satisfy ``is_valid_sql``."""
    digits_sql = f"lpad(CAST(number AS STRING), {len(placeholder)}, '0')"
    candidates_sql = f"transform(sequence(0, {10 ** len(placeholder) - 1}), number -> replace(draft, '{placeholder}', {digits_sql}))"
    return f"filter({candidates_sql}, value -> {is_valid_sql})[0]"
