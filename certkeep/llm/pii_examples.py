"""Generate synthetic PII training data by inserting random values into unlabelled corpus text.

In a template, ``#`` is a digit, ``^`` an uppercase letter, ``&`` a lowercase letter, ``*`` a hex
digit and ``~`` a letter or digit; ``{m,n}`` repeats the preceding placeholder. ``\\w`` is a corpus
word, ``\\W`` a capitalised corpus word and ``<a|b>`` a random choice. In a context template
(``settings``), ``{}`` marks where the value is inserted.
"""

import re
from collections.abc import Sequence
from random import Random
from string import (
    ascii_letters,
    ascii_lowercase,
    ascii_uppercase,
    digits,
    hexdigits,
    punctuation,
)
from typing import NamedTuple

from certkeep.llm.pii_patterns import Span
from certkeep.llm.span_features import PII_CUE_PATTERN


class PiiTemplate(NamedTuple):
    """Value formats (``forms``) and context templates (``settings``) for one type of value.

    ``bare_forms`` are recognisable on their own, so they are also generated without context.
    """

    forms: tuple[str, ...]
    settings: tuple[str, ...] = ("{}",)
    bare_forms: tuple[str, ...] = ()


_TLD_TEMPLATE = "<com|org|net|de|fr|es|io|edu>"
_MAILBOX_TEMPLATE = r"<\w|\w.\w|&.\w|&&.\w|\w##>"
_MONTH_TEMPLATE = "<January|February|March|April|May|June|July|August|September|October|November|December>"
_YEAR_TEMPLATE = "<19|20>##"
_DATE_TEMPLATES = (
    f"{_YEAR_TEMPLATE}-##-##",
    f"#{{1,2}}/#{{1,2}}/{_YEAR_TEMPLATE}",
    f"#{{1,2}}.#{{1,2}}.{_YEAR_TEMPLATE}",
    f"#{{1,2}} {_MONTH_TEMPLATE} {_YEAR_TEMPLATE}",
    f"{_MONTH_TEMPLATE} #{{1,2}}, {_YEAR_TEMPLATE}",
)
_SECRET_KEY_TEMPLATE = (
    "<token|secret|password|passwd|api_key|apikey|access_key|auth_token>"
)

# Templates by PII type. Key order determines the order in which spans are reported.
PII_TEMPLATES = {
    "email": PiiTemplate(
        (
            rf"{_MAILBOX_TEMPLATE} <[at]|(at)|@> \w.{_TLD_TEMPLATE}",
            rf"{_MAILBOX_TEMPLATE}<[at]|(at)|@>\w.{_TLD_TEMPLATE}",
            rf"{_MAILBOX_TEMPLATE} <[at] \w [dot]|(at) \w (dot)|at \w dot> {_TLD_TEMPLATE}",
        ),
        ("{}", "<email|mail|contact>: {}", "write to {}"),
    ),
    "ip": PiiTemplate(
        (
            "2###" + ":*{3,4}" * 7,
            "<2001|2a02|fe80>:" + "<|*{2,4}:>" * 2 + ":" + "<|*{2,4}:>" * 3 + "*{1,4}",
        ),
        ("{}", "<from|host|IP|address> {}"),
    ),
    "card": PiiTemplate(
        (
            "#{16,16}",
            "#{16,16}",
            "#### #### #### ####",
            "####-####-####-####",
            "3### ###### #####",
        ),
        ("{}", "{}", "<card|Visa|Mastercard|card number:> {}"),
    ),
    "phone": PiiTemplate(
        (
            "(###) ###-####",
            "<###-###-####|###.###.####>",
            "0#{2,4}< |/>#{6,8}",
            "<0# ## ## ## ##|0## #### ####>",
        ),
        ("{}", "<call|phone|Tel.|tel:|mobile:|fax> {}"),
    ),
    "bank_account": PiiTemplate(
        (
            "^^##<#{16,22}|^^^^#{10,14}>",
            "^^## #### #### #### #### ##",
            "^^## ^^^^ #### #### #### ##",
        ),
        ("{}", "<IBAN|IBAN:|account> {}"),
    ),
    "national_id": PiiTemplate(
        ("###-##-####",), ("{}", "<SSN|SSN:|social security number> {}")
    ),
    "secret": PiiTemplate(
        ("*{32,64}", "*{10,31}", "~{10,40}#~~"),
        (
            f'{_SECRET_KEY_TEMPLATE}< = |=|: >"{{}}"',
            f"{_SECRET_KEY_TEMPLATE}< = |=|: >'{{}}'",
            f"{_SECRET_KEY_TEMPLATE}<=|: >{{}}",
            "Bearer {}",
        ),
        ("<sk|pk|ghp><-|_>~{20,40}#", "AKIA" + "<^|^|^|#>" * 16),
    ),
    "person": PiiTemplate(
        (r"\W", r"\W \W", r"\W \W", r"\W <^. |\W->\W", r"\W-\W<| \W>"),
        (
            "<Mr|Mrs|Ms|Dr|Prof|Sr|Sra><.|> {}",
            "<Herr|Frau|Mme|Dear|Name:|my name is> {}",
        ),
    ),
    "address": PiiTemplate(
        (
            r"#{1,4} \W<| \W> <Street|Avenue|Road|Lane|Drive|Boulevard|St|Ave|Rd>",
            r"#{1,3} <rue|avenue|boulevard> \W",
            r"<Calle|Avenida|Via> \W #{1,3}",
            r"\W<straße|strasse|weg|allee> #{1,3}",
        ),
        ("{}", "<at|address:|lives at> {}"),
    ),
    "birth_date": PiiTemplate(
        _DATE_TEMPLATES,
        (
            "<born|born on|birthday> {}",
            "<DOB|DOB:|date of birth:> {}",
            "<geboren am|né le|née le|nacido el|nacida el> {}",
            "am {} geboren",
        ),
    ),
}
PII_TYPES = tuple(PII_TEMPLATES)

# Negative examples: numbers and names that are not PII.
NON_PII_TEMPLATES = (
    PiiTemplate(
        _DATE_TEMPLATES, ("{}", "<on|since|updated|published|date:|am|le|el> {}")
    ),
    PiiTemplate(
        (
            "#{1,4}",
            "#{5,13}",
            _YEAR_TEMPLATE,
            f"({_YEAR_TEMPLATE})",
            f"{_YEAR_TEMPLATE}-{_YEAR_TEMPLATE}",
            "[#{1,2}]",
            "#<st|th>",
        )
    ),
    PiiTemplate(
        (
            "#{1,3}<.|,>#{1,6}",
            "<$|€>#{1,3}<|,###|.##>",
            "#{1,3},###,###",
            "#{1,3}<%| km| MB>",
        )
    ),
    PiiTemplate(
        ("#.#{1,2}<|.#{1,3}>", "#"), ("<version|Version|section|page|Table> {}", "v{}")
    ),
    PiiTemplate(
        (
            "##:##<|:##>",
            "#{1,4}<-|/|x| - | to >#{1,4}",
            "978-#-###-#####-#",
            "#{1,3} @ #.##",
        )
    ),
    PiiTemplate(
        ("#{1,3} #{1,4} #{1,3}<| #{1,5}| #{1,2} #{1,3}>", "#{1,3}, #{1,3}, #{1,3}")
    ),
    PiiTemplate(
        ("*{7,12}", "*{32,64}"), ("<commit|checksum|sha256|md5|revision><|:> {}",)
    ),
    PiiTemplate(
        (
            r"\w#{1,6}",
            r"\w<_|->#{1,6}",
            r"\W #{1,4}",
            r"#{1,4} \W<| \W>",
            "^{2,4}<-| |>#{1,4}",
        )
    ),
    PiiTemplate(
        (
            r"\w dot \w",
            r"@\w",
            r'\w = <#{1,5}|"\w#">',
            r"\W \W<|,> \W #.#",
            "^^ ^^-^^ #.#",
        )
    ),
)

_ALPHABETS = {
    "#": digits,
    "^": ascii_uppercase,
    "&": ascii_lowercase,
    "*": hexdigits[:16],
    "~": ascii_letters + digits,
}
_CHOICE_PATTERN = re.compile("<([^<>]*)>")
_PLACEHOLDER_PATTERN = re.compile(r"([#^*~])(?:\{(\d+),(\d+)\})?|\\([wW])")
_CONTEXT_WORDS = 4


def _render_template(template: str, words: Sequence[str], rng: Random) -> str:
    def fill_placeholder(match: re.Match) -> str:
        if match[4]:
            word = rng.choice(words)
            return word.capitalize() if match[4] == "W" else word.lower()
        count = rng.randint(int(match[2] or 1), int(match[3] or 1))
        return "".join(rng.choices(_ALPHABETS[match[1]], k=count))

    return _PLACEHOLDER_PATTERN.sub(
        fill_placeholder,
        _CHOICE_PATTERN.sub(lambda choice: rng.choice(choice[1].split("|")), template),
    )


def generate_labelled_sentence(passage: str, rng: Random) -> tuple[str, list[Span]]:
    """Mix one or two random values with words from a passage; return the text and its PII spans.

    Passage words that contain a PII cue are dropped because they are unlabelled. About a third of
    the rest are replaced with random letters so the model learns to handle out-of-vocabulary words.
    """

    def generate_random_word() -> str:
        return "".join(rng.choices(ascii_lowercase, k=rng.randint(3, 9)))

    non_cue_words = (
        word for word in passage.split() if not re.search(PII_CUE_PATTERN, word)
    )
    context = [
        generate_random_word() if rng.random() < 1 / 3 else word
        for word in non_cue_words
    ]
    words = [word for word in context if word.isalpha() and len(word) > 2] + [
        generate_random_word()
    ]

    def pop_context_words() -> list[str]:
        count = rng.randint(0, _CONTEXT_WORDS)
        head, context[:] = context[:count], context[count:]
        return head

    text, spans = "", []
    for _ in range(rng.choice((1, 1, 2))):
        pii_type = rng.choice(PII_TYPES) if rng.random() < 0.6 else None
        template = (
            PII_TEMPLATES[pii_type] if pii_type else rng.choice(NON_PII_TEMPLATES)
        )
        value_format = rng.choice(template.forms + template.bare_forms)
        omit_context = value_format in template.bare_forms and rng.random() < 0.7
        prefix, suffix = (
            "{}" if omit_context else rng.choice(template.settings)
        ).split("{}")
        parts = [
            _render_template(fragment, words, rng)
            for fragment in (prefix, value_format, suffix)
        ]
        if pii_type not in ("email", "person", "address") and rng.random() < 0.1:
            parts = [part.upper() for part in parts]
        text += " ".join([*pop_context_words(), parts[0]])
        spans += [(pii_type, len(text), len(text) + len(parts[1]))] if pii_type else []
        trailing_punct = rng.choice(("", "", "", ".", ",", rng.choice(punctuation) * 2))
        text += f"{parts[1]}{parts[2]}{trailing_punct} "
    return text + " ".join(pop_context_words()), spans
