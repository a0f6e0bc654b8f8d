"""Word lists and alphabets for detecting person names and generating surrogates."""

# Common given names, keyed by script and typical gender.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amanda Angela Anna Barbara Camille Carmen Charlotte Claire Claudia Elizabeth Emily Emma
        Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Katharina Laura Linda Lisa Margaret Maria
        Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan Ursula
        """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Alejandro Andreas Andrew Anthony Antonio Bob Carlos Charles Christopher Daniel David
        François George Hans Jacques James Javier Jean John Joseph José Juan Klaus Luis Matthew Michael
        Miguel Mohammed Nicolas Paul Peter Philippe Pierre Richard Robert Stefan Thomas William Wolfgang
        """.split(),
    (
        "cyrillic",
        "female",
    ): "Анастасия Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("greek", "female"): "Αικατερίνη Βασιλική Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Γιάννης Δημήτρης Κωνσταντίνος Νίκος Παναγιώτης".split(),
}

# Honorifics: any capitalised word after one is treated as a name. Only short titles may end in a period.
SHORT_TITLES = "Dr Mlle Mme Mr Mrs Ms Prof Sr Sra".split()
TITLES = (
    "Frau Herr Madame Miss Monsieur Señor Señora Господин Госпожа Κυρία Κύριος".split()
)

# Surname suffixes that indicate gender and are therefore preserved in surrogates.
GENDERED_ENDINGS = "ová ova ov eva ev ska ski ова ов ева ев ина ин ская ский ου ού ος ης ας a а η".split()

# Replacement alphabet for each character class. Order matters: the first matching pattern is used.
ALPHABETS = {
    r"[0-9]": "0123456789",
    r"[aeiouyà-æè-ïò-öø-ý]": "aeiou",
    r"[аеёиоуыэюяії]": "аеиоу",
    r"\p{IsCyrillic}": "бвгдзклмнпрстф",
    r"[αεηιουωάέήίόύώ]": "αεηιο",
    r"\p{IsGreek}": "βγδθκλμνπρστφχ",
    r"\p{IsArabic}": "بتجحدرزسشعفقكلمن",
    r"\p{IsHebrew}": "בגדזחטלסקרשת",
    r"\p{IsHan}": "安白方高何江林马宋田王文夏许叶周",
    r"\p{IsHiragana}": "あかきこさしたとなのはまみやゆり",
    r"\p{IsKatakana}": "アカキコサシタトナノハマミヤユリ",
    r"\p{IsHangul}": "가나도미민서수아연우윤은재준지하",
    r"[\p{L}\p{N}]": "bcdfghklmnprstvz",
}
