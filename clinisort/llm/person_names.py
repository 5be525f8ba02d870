"""Reference data for detecting and replacing person names."""

import unicodedata

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"

# Common given names by script and typical gender, excluding names that are also ordinary words.
GIVEN_NAMES = {
    (
        "LATIN",
        FEMALE,
    ): """
        Alice Amelia Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth Emily Emma Fatima Hannah Isabel Jane
        Jennifer Jessica Julia Laura Linda Lucía Margaret Maria Marie Mary María Monika Olivia Patricia Priya Sabine
        Sarah Sofia Sophie Susan Ursula
    """.split(),
    (
        "LATIN",
        MALE,
    ): """
        Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Daniel David Diego François George Hans Jacques James
        Javier John Joseph José Juan Jürgen Klaus Luis Matthew Michael Miguel Mohammed Nicolas Paul Peter Pierre Rahul
        Richard Robert Stefan Thomas William Wolfgang
    """.split(),
    (
        "CYRILLIC",
        FEMALE,
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Татьяна".split(),
    (
        "CYRILLIC",
        MALE,
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Сергей".split(),
    ("GREEK", FEMALE): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    ("GREEK", MALE): "Γιώργος Δημήτρης Ιωάννης Κωνσταντίνος Νίκος Παναγιώτης".split(),
}
GENDERS = {name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names}

# Titles that precede a name.
TITLES = {
    **dict.fromkeys("Frau Madame Miss Mme Mrs Ms Señora Sra".split(), FEMALE),
    **dict.fromkeys("Herr Monsieur Mr Señor Sr".split(), MALE),
    **dict.fromkeys("Dr Mx Prof".split(), UNKNOWN),
}

# Vowels and consonants used to generate surrogate names.
ALPHABETS = {
    "LATIN": ("aeiou", "bcdfghklmnprstvz"),
    "CYRILLIC": ("аеиоу", "бвгдзклмнпрст"),
    "GREEK": ("αεηιο", "βγδζκλμνπρτφ"),
}
# Suffixes that mark a generated given name as female or male.
GIVEN_ENDINGS = {
    ("LATIN", FEMALE): "ina",
    ("LATIN", MALE): "on",
    ("CYRILLIC", FEMALE): "ина",
    ("CYRILLIC", MALE): "ий",
    ("GREEK", FEMALE): "ία",
    ("GREEK", MALE): "ος",
}
# Family name suffixes that are preserved because they indicate gender.
FAMILY_ENDINGS = "ская ский ова ева ина ов ев ин ου ος ης ας ska ski ová".split()


def get_script(letter: str) -> str:
    """Return the first word of the letter's Unicode name, such as LATIN, CYRILLIC or CJK."""
    return unicodedata.name(letter, "LATIN").split()[0]
