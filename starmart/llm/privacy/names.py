"""Word lists for detecting person names, and alphabets for generating surrogates."""

# Given names by script and gender. Names that are also common words are excluded.
GIVEN_NAMES = {
    (
        "Latin",
        "female",
    ): """
        Alice Amanda Amelia Anna Barbara Carmen Catherine Charlotte Chloé Claire Claudia Elena Elizabeth Emily Emma
        Fatima Francesca Hannah Helen Ingrid Isabel Jane Jennifer Jessica Julia Karen Katarzyna Laura Linda Lisa
        Lucía Margaret Maria María Marie Mary Monika Nancy Natalie Olivia Patricia Priya Rachel Rebecca Sabine Sandra
        Sarah Sofia Sophie Susan Ursula
        """.split(),
    (
        "Latin",
        "male",
    ): """
        Ahmed Alejandro Alexander Andreas Andrew Anthony Antonio Brian Carlos Charles Christopher Daniel David Diego
        Edward François George Giovanni Hans Henry Jacques James Javier John José Joseph Juan Jürgen Kevin Klaus
        Luis Matthew Michael Miguel Mohammed Nicolas Paul Peter Pierre Piotr Rahul Richard Robert Stefan Steven
        Thomas William Wolfgang
        """.split(),
    (
        "Latin",
        "either",
    ): "Alexis Andrea Avery Camille Casey Dominique Jamie Leslie Riley".split(),
    (
        "Cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "Cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("Greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ειρήνη Ελένη Μαρία Σοφία".split(),
    (
        "Greek",
        "male",
    ): "Γεώργιος Γιάννης Δημήτρης Κωνσταντίνος Νίκος Παναγιώτης Χρήστος".split(),
}

TITLES = """
    Dr. Frau Herr Madame Miss Mme Monsieur Mr Mr. Mrs Mrs. Ms Ms. Mx. Prof. Señor Señora Sr. Sra. г-жа г-н
    """.split()

# Gendered surname suffixes. These are preserved so that relatives still share a family name after replacement.
GENDERED_ENDINGS = (
    "ová ska ská ski ský ев ева ин ина ов ова ская ский όπουλος οπούλου ος ου".split()
)

# (pattern, alphabet) pairs. A character's replacement is sampled from the alphabet of the first pattern it matches.
ALPHABETS = (
    (r"\p{N}", "0123456789"),
    ("[aeiouyà-åè-ïò-öø-ý]", "aeiou"),
    (r"\p{IsLatin}", "bcdfghklmnprstvz"),
    ("[аеёиоуыэюяії]", "аеиоу"),
    (r"\p{IsCyrillic}", "бвгдзклмнпрстх"),
    ("[αεηιουωάέήίόύώ]", "αειου"),
    (r"\p{IsGreek}", "βγδθκλμνπρτφχ"),
    (r"\p{IsHan}", "安白春德东方国海华金林明平山文西新云中"),
    (r"\p{IsHiragana}", "あおかきさしたとなのはひまみやゆらり"),
    (r"\p{IsKatakana}", "アオカキサシタトナノハヒマミヤユラリ"),
    (r"\p{IsHangul}", "가나도라민바서아영은재준지하현호"),
    (r"\p{IsArabic}", "ابتجحدرسعفكلمنهوي"),
    (r"\p{IsHebrew}", "אבגדהוזחטילסערשת"),
    (r"\p{IsDevanagari}", "कगचजतदनपबमयरलवसह"),
    (r"\p{L}", "bcdfghklmnprstvz"),
)
