"""Reference data for detecting personal names and generating surrogates of the same script and gender."""

import unicodedata
from dataclasses import dataclass

FEMALE = "female"
MALE = "male"
NEUTRAL = "neutral"


@dataclass(frozen=True)
class Script:
    """A script's letters, plus its common given names and given name and surname suffixes by gender."""

    vowels: str
    consonants: str
    given_names: dict[str, str]
    given_endings: dict[str, str]
    surname_endings: dict[str, str]


SCRIPTS = {
    "LATIN": Script(
        "aeiou",
        "bdfgklmnprstv",
        {
            FEMALE: "alice ana anna barbara camille carmen claire elena elizabeth emily emma isabel jane "
            "jennifer jessica julia karen laura linda lisa lucía maria marie mary maría monika nathalie "
            "olivia patricia petra sabine sarah sofia sophie susan",
            MALE: "andreas antonio bob carlos charles daniel david françois george hans jacques james javier "
            "jean john joseph josé juan klaus louis luis michael miguel paul peter pierre richard robert "
            "stefan thomas william wolfgang",
        },
        {FEMALE: "a ina ella ia", MALE: "o us an ert", NEUTRAL: "y en is"},
        {NEUTRAL: "son er ez man ard ini"},
    ),
    "CYRILLIC": Script(
        "аеиоу",
        "бвгдзклмнпрст",
        {
            FEMALE: "анна екатерина елена ирина мария наталья ольга светлана татьяна юлия",
            MALE: "александр алексей андрей владимир дмитрий иван михаил николай павел сергей",
        },
        {FEMALE: "ина ия ана", MALE: "ей ислав имир", NEUTRAL: "и"},
        {FEMALE: "ова ева ина ская", MALE: "ов ев ин ский", NEUTRAL: "енко ук"},
    ),
    "GREEK": Script(
        "αειο",
        "βγδκλμνπρτ",
        {
            FEMALE: "άννα βασιλική ελένη κατερίνα μαρία σοφία",
            MALE: "γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης",
        },
        {FEMALE: "ία ίνα", MALE: "ίος άκης", NEUTRAL: "ί"},
        {FEMALE: "ού ου η", MALE: "ος ης ας", NEUTRAL: "ί"},
    ),
}
GIVEN_NAMES = {
    name: gender
    for script in SCRIPTS.values()
    for gender, names in script.given_names.items()
    for name in names.split()
}
# Honorifics that precede a name.
TITLES = (
    dict.fromkeys(
        "mrs ms miss frau madame mme mlle señora sra госпожа κυρία".split(), FEMALE
    )
    | dict.fromkeys("mr herr monsieur señor sr господин κύριος".split(), MALE)
    | dict.fromkeys("dr prof".split(), NEUTRAL)
)
# Titles that are written in lowercase mid-sentence.
LOWERCASE_TITLES = "madame monsieur señora señor госпожа господин κυρία κύριος".split()


def detect_script(letter: str) -> str:
    """Return the name of a letter's script, such as ``LATIN``."""
    return unicodedata.name(letter, "").partition(" ")[0]


def infer_surname_gender(surname: str) -> str:
    """Infer gender from a lowercase surname's suffix, defaulting to ``NEUTRAL``."""
    suffixes = SCRIPTS[detect_script(surname[0])].surname_endings
    return next(
        (
            gender
            for gender in suffixes
            if surname.endswith(tuple(suffixes[gender].split()))
        ),
        NEUTRAL,
    )
