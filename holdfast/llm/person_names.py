"""Reference data for personal names in each script: common given names by gender, and surname components."""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Script:
    """Name data for one script. ``letters`` is the body of a regex character class; all other fields are lowercase.

    ``endings`` are surname suffixes that indicate gender or origin. A surname's surrogate preserves its suffix.
    """

    letters: str
    vowels: str
    consonants: str
    female: tuple[str, ...]
    male: tuple[str, ...]
    endings: tuple[str, ...]
    titles: tuple[str, ...]


def _listed(words: str) -> tuple[str, ...]:
    return tuple(words.split())


# Common given names (excluding those that are also ordinary words), surname suffixes and titles.
LATIN = Script(
    letters="A-Za-zÀ-ÖØ-öø-ɏ",
    vowels="aeiou",
    consonants="bdfghklmnprstvz",
    female=_listed(
        "alice amanda ana anna barbara camille carmen catherine charlotte claire claudia elena elizabeth emily emma "
        "fatima hannah helen ingrid isabel jane jennifer jessica julia karen laura linda lisa lucía margaret maria "
        "marie mary maría monika nancy nathalie olivia patricia priya sabine sandra sarah sophie susan ursula"
    ),
    male=_listed(
        "ahmed andreas andrew anthony antonio bob carlos charles christopher daniel david diego edward françois "
        "george hans henry jacques james javier john joseph josé juan jürgen kevin klaus louis luis matthew michael "
        "miguel nicolas pablo paul pedro peter philippe pierre rahul richard robert stefan thomas william wolfgang"
    ),
    endings=_listed("dóttir ez mann ova ová ska ski son"),
    titles=_listed(
        "dr frau herr madame miss mlle mme monsieur mr mrs ms prof señor señora sr sra"
    ),
)
CYRILLIC = Script(
    letters="Ѐ-ӿ",
    vowels="аеиоу",
    consonants="бвгдзклмнпрстфш",
    female=_listed(
        "анастасия анна дарья екатерина елена ирина мария наталья ольга светлана татьяна юлия"
    ),
    male=_listed(
        "александр алексей андрей борис владимир дмитрий иван игорь михаил николай павел сергей"
    ),
    endings=_listed("ев ева енко ин ина ов ова ович овна ская ский"),
    titles=_listed("господин госпожа"),
)
GREEK = Script(
    letters="ΆΈ-ώ",
    vowels="αεηιο",
    consonants="βγδζθκλμνπρτφχ",
    female=_listed("αγγελική αικατερίνη βασιλική γεωργία δήμητρα ελένη μαρία σοφία"),
    male=_listed("βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος"),
    endings=_listed("άκη άκης ίδης ίδου οπούλου όπουλος ας ης ος ου"),
    titles=_listed("κυρία κύριος"),
)
SCRIPTS = (LATIN, CYRILLIC, GREEK)
