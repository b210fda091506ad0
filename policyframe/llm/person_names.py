"""Reference data for detecting and generating personal names in each writing script."""

from typing import NamedTuple


class Script(NamedTuple):
    """A script's common given names by gender, and the letters and suffixes used to generate surnames.

    ``endings`` maps a regex for the suffix of a real surname to replacement suffixes of the same gender. The first
    matching pattern is used.
    """

    name: str
    female: str
    male: str
    consonants: str
    vowels: str
    endings: dict[str, str]


# Given names are limited to common ones that are not also ordinary words. The last script is the fallback.
SCRIPTS = (
    Script(
        name="Cyrillic",
        female="Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        male="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей",
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        endings={"[ая]$": "лова нова рина ская", "": "лов нов рин ский"},
    ),
    Script(
        name="Greek",
        female="Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Μαρία Σοφία",
        male="Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
        consonants="βγδζκλμνπρστ",
        vowels="αειο",
        endings={"ς$": "πουλος δάκης λίδης", "": "πούλου δάκη λίδου"},
    ),
    Script(
        name="Latin",
        female="""
            Alice Amanda Ana Anna Barbara Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma Fatima Hannah
            Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret Maria María Marie Mary Monika
            Nathalie Olivia Patricia Sabine Sarah Sophie Susan Ursula
        """,
        male="""
            Ahmed Andreas Andrew Anthony Antonio Carlos Charles Christopher Daniel David François George Hans Jacques
            James Javier John José Joseph Juan Jürgen Kevin Klaus Luis Manuel Matthew Michael Miguel Mohammed Nicolas
            Paul Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang
        """,
        consonants="bcdfghklmnprstvw",
        vowels="aeiou",
        endings={
            "(?:ova|ová|ska)$": "rova nska",
            "(?:ov|ski|sky)$": "rov nski",
            "": "berg by ford lez mont ner rini son ton well",
        },
    ),
)

# Honorifics. Capitalized words that follow one are treated as a name.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Sr Sra г-н г-жа κος κα".split()
