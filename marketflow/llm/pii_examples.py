"""Training data for the entity tagger: synthetic names, addresses and numbers inserted into prose.

Each person is introduced with a context cue and also mentioned without one, using the same
templates as non-person names. Only the link to the introduction distinguishes the two, which is
what the skip edges must learn.
"""

import random
import re
import string

OUTSIDE, PERSON, ADDRESS, NUMBER = LABELS = ("outside", "person", "address", "number")

TITLES = "Mr. Mrs. Ms. Dr. Prof. Mr Dr Herr Frau Monsieur Madame Mme Sr. Sra. Señor Señora".split()

# Common given names and surnames, plus syllables for generating synthetic names.
GIVEN_NAMES = (
    "Alice Anna Carlos Claire David Elena Emma Hans James Jane Jean John José Juan Laura Lucía "
    "Maria Mary Michael Paul Peter Pierre Robert Sarah Sophie Thomas William"
).split()
SURNAMES = (
    "Brown Dubois García Johnson Jones López Martin Miller Müller Schmidt Smith".split()
)
_ONSETS = "b d f g k l m n p r s t v w z br kl".split()
_SYLLABLES = [
    onset + rime for onset in _ONSETS for rime in "a e i o u an or el".split()
]

_INTRODUCTION_TEMPLATES = (
    *[f"{title} {{{part}}}" for title in TITLES for part in ("surname", "name")],
    *[
        f"\n{greeting} {{name}},\n"
        for greeting in "Dear Hello Hi Liebe Lieber Cher Estimado".split()
    ],
    *[
        f"\n{field}: {{name}}\n"
        for field in "Name From Author Patient Customer Nom Nombre".split()
    ],
    *[
        f"\n{closing},\n{{name}}\n"
        for closing in ("Sincerely", "Kind regards", "Cordialement")
    ],
    "\nDear {given},\n",
    "My name is {name}.",
    "My name is {given} and I work here.",
    "Please contact {name} for details.",
    "It was signed by {name}.",
    "written by {name}",
    "{name} was born in {year}.",
    "{name}, aged {small}, said so.",
    "Mein Name ist {name}.",
    "Je m'appelle {name}.",
    "Me llamo {name}.",
)
_MENTION_TEMPLATES = (
    "{word}",
    "{word}",
    "{word} was there.",
    "{word} is late.",
    "We heard of {word} today.",
    "Later, {word} came up again.",
    "That is {word}'s.",
    "and {word} too",
    "It went to the {word}.",
    "That was clear. {word} signed off.",
)
_PII_TEMPLATES = (
    "She lives at {address}.",
    "Send it to {address}, please.",
    "\nAddress: {address}\n",
    "{address}",
    "{number}",
    "{number}",
    "{number}.",
    "Call {number} now.",
    "\nSSN: {number}\n",
    "My account is {number}.",
)
_NON_PII_TEMPLATES = (
    "The {thing} {thing} opened in {year}.",
    "We flew to {thing} on {small} March {year}.",
    "It runs on {thing} version {small}.{small}.",
    "\nChapter {small}: The {thing} Report\n",
    "It cost {small},{hundreds} on {year}-{small}-{small}.",
    "About {year}{small} people came, and {hundreds} stayed.",
    "\nReleased under the {thing} Public License, Version {small}.{small}.\n",
    "\nLicensed under the {acronym} License.\n",
    "See {acronym} {acronym}-{acronym} {small}.{small}.",
    "The checksum is {hex}.",
    'id = "{hex}"',
    "{thing} Inc. and the University of {thing} agreed on Monday.",
    "\n{thing} {thing} {thing} {thing} {thing} {thing}\n",
    "\nA {thing} {thing} {thing} Guide\n",
    "{echo}",
    "{acronym} {shout} {shout} {shout} {acronym}.",
    "and then,\n{thing} came",
    "Hello World. Thank you. Please wait. Dear me.",
)
# In these formats, # is a placeholder for a digit and * for a name.
_ADDRESS_FORMATS = (
    *[
        f"{house} * {suffix}"
        for house in ("##", "###")
        for suffix in "Street Road Avenue Lane".split()
    ],
    "# * Drive",
    "#### * Boulevard",
    "## Rue *",
    "Calle * ##",
    "* Straße ##",
)
_NUMBER_FORMATS = (
    "###-##-####",
    "###-###-####",
    "(###) ###-####",
    "#### #### #### ####",
    "#" * 16,
    "#" * 13,
)


def generate_labelled_text(
    prose: str, rng: random.Random, casual: bool = False
) -> list[tuple[str, str]]:
    """Insert synthetic sentences into ``prose`` and return ordered ``(segment, label)`` pairs.

    If ``casual`` is set, also generate lower-case entity mentions, two-letter surnames and
    surnames sampled from the words in ``prose``.
    """

    def generate_name() -> str:
        return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3))).capitalize()

    def generate_value(formats: tuple[str, ...]) -> str:
        pattern = rng.choice(formats).replace("*", generate_name())
        return re.sub("#", lambda _: rng.choice(string.digits), pattern)

    slot_generators = {
        "address": lambda: (generate_value(_ADDRESS_FORMATS), ADDRESS),
        "number": lambda: (generate_value(_NUMBER_FORMATS), NUMBER),
        "thing": lambda: (generate_name(), OUTSIDE),
        "acronym": lambda: (generate_name()[: rng.randint(2, 3)].upper(), OUTSIDE),
        "echo": lambda: (" ".join([generate_name()] * rng.randint(2, 12)), OUTSIDE),
        "shout": lambda: (generate_name().upper(), OUTSIDE),
        "small": lambda: (str(rng.randint(1, 28)), OUTSIDE),
        "hundreds": lambda: (str(rng.randint(100, 999)), OUTSIDE),
        "year": lambda: (str(rng.randint(1900, 2030)), OUTSIDE),
        "hex": lambda: (rng.randbytes(20).hex(), OUTSIDE),
    }

    def render(
        templates: tuple[str, ...], label: str = OUTSIDE, **slot_values: str
    ) -> list:
        segments = []
        for literal, slot, _, _ in string.Formatter().parse(
            rng.choice(templates) + " "
        ):
            segments.append((literal, OUTSIDE))
            if slot:
                segments.append(
                    (slot_values[slot], label)
                    if slot in slot_values
                    else slot_generators[slot]()
                )
        return segments

    sentences = [
        render(_PII_TEMPLATES),
        render(_PII_TEMPLATES),
        render(_NON_PII_TEMPLATES),
        render(_NON_PII_TEMPLATES),
    ]
    for _ in range(rng.randint(1, 3)):
        given = rng.choice(GIVEN_NAMES) if rng.random() < 0.4 else generate_name()
        surname = rng.choice(SURNAMES) if rng.random() < 0.2 else generate_name()
        if casual:
            short_surname = rng.choice(string.ascii_uppercase) + rng.choice("aeiou")
            word = rng.choice(re.findall(r"[^\W\d_]+", prose) or ["the"]).capitalize()
            surname = rng.choices((surname, short_surname, word), (3, 1, 1))[0]
        name = f"{given} {surname}"
        non_person_name = " ".join(generate_name() for _ in range(rng.randint(1, 2)))
        sentences.append(
            render(
                _INTRODUCTION_TEMPLATES, PERSON, given=given, surname=surname, name=name
            )
        )
        introduced_name = next(
            segment for segment, label in sentences[-1] if label == PERSON
        )
        for label, full_mention in (
            (PERSON, introduced_name),
            (OUTSIDE, non_person_name),
        ):
            last_word = full_mention.split()[-1]
            variants = [
                full_mention,
                full_mention.split()[0],
                last_word,
                last_word.upper(),
                f"{last_word}s",
            ]
            forms = rng.choices(variants, (2, 2, 4, 1, 1), k=rng.randint(0, 5))
            forms = [
                form.lower() if casual and rng.random() < 0.5 else form
                for form in forms
            ]
            sentences += [
                render(_MENTION_TEMPLATES, label, word=form) for form in forms
            ]
    if casual:
        address = generate_value(_ADDRESS_FORMATS)
        street_type = next(
            word
            for word in address.split()
            if word in " ".join(_ADDRESS_FORMATS).split()
        )
        sentences.append(render(_PII_TEMPLATES[:3], ADDRESS, address=address))
        sentences.append(render(_PII_TEMPLATES, ADDRESS, address=address.lower()))
        sentences.append(render(_MENTION_TEMPLATES, word=street_type.lower()))

    parts = [[(word + " ", OUTSIDE)] for word in prose.split(" ")]
    for sentence in sentences:
        prefix = rng.choices(("", "so. ", "so.\n"), (3, 1, 1))[0]
        parts.insert(rng.randint(0, len(parts)), [(prefix, OUTSIDE), *sentence])
    return [segment for part in parts for segment in part]
