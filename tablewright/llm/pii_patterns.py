"""Java regular expressions and word lists for PII detection."""

from typing import NamedTuple

ALPHANUMERIC = r"\p{Ll}\p{Lu}0-9"
NOT_LETTER_OR_DIGIT = r"[^\p{L}\p{N}]"
WORD_START = rf"(?<![{ALPHANUMERIC}])"
WORD_END = rf"(?![{ALPHANUMERIC}])"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX = "[0-9A-Fa-f]"


class PiiKind(NamedTuple):
    """A PII type. Text matching ``prefix`` or ``suffix`` is non-identifying and is preserved."""

    name: str
    pattern: str
    prefix: str = ""
    suffix: str = ""


# The published prefixes of access keys for widely used cloud, code hosting, chat and payment APIs.
_KEY_PREFIX = (
    "AKIA|ASIA|AIza|gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk-|[sr]k_(?:live|test)_"
)

PII_KINDS = (
    PiiKind(
        "email",
        rf"[{ALPHANUMERIC}][{ALPHANUMERIC}._%+-]{{0,63}}+@"
        rf"(?:[{ALPHANUMERIC}-]{{1,63}}+\.){{1,8}}[\p{{Ll}}\p{{Lu}}]{{2,24}}",
        suffix=r"\.[^.]+",
    ),
    PiiKind("ipv4", rf"(?=\d)(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    PiiKind("card", r"\d{15,16}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"),
    PiiKind("ssn", r"\d{3}-\d{2}-\d{4}"),
    PiiKind(
        "phone",
        r"(?=[+(\d])(?:\+1[ .-]?|1[ .-])?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .()-]{0,2}\d){7,14}",
        prefix=r"\+[17]|1(?=[ .-])|\+\d{2,3}(?=\D)|\+\d{2}",
    ),
    PiiKind("iban", r"[A-Z]{2}\d{2}(?: ?[A-Z0-9]{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?"),
    PiiKind(
        "hex_address",
        rf"(?={_HEX}{{1,4}}+[:-])(?:{_HEX}{{1,4}}(?::{_HEX}{{1,4}}){{7}}"
        rf"|(?:{_HEX}{{1,4}}:){{2,6}}(?::{_HEX}{{1,4}}){{1,5}}"
        rf"|{_HEX}{{2}}(?:[:-]{_HEX}{{2}}){{5}})",
    ),
    PiiKind(
        "secret",
        rf"A[KS]IA[A-Z0-9]{{16}}|(?:{_KEY_PREFIX})(?=[A-Za-z_-]*+\d)[A-Za-z0-9_-]{{20,}}",
        prefix=rf"(?:{_KEY_PREFIX})(?=[_-]*[A-Za-z0-9])",
    ),
)

# Secrets detectable only from context: a value after a label such as "password", or quoted hex.
_SECRET_LABEL = r"""(?i:password|passwd|pwd|secret|token|(?:api|access|secret|private)[_ -]?key)["']? ?"""
GENERIC_SECRET = (
    r"""(?<=[=:"']|[=:] )(?:"""
    rf"""(?:(?<={_SECRET_LABEL}= ?["']?|{_SECRET_LABEL}: ?["'])|(?<={_SECRET_LABEL}: ?)(?=[^\s\d]*+\d))"""
    rf"""[^\s"']{{5,}}[{ALPHANUMERIC}]"""
    rf"""|(?<=["']){_HEX}{{32,}}+(?=["']))"""
)

TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Mme Mlle Sr Sra Srta".split()


class NameStyle(NamedTuple):
    """Common given names in one script, and the letters and endings used to generate synthetic names."""

    script: str
    female: str
    male: str
    consonants: str
    vowels: str
    feminine_form: str
    feminine_ending: str
    masculine_ending: str


NAME_STYLES = (
    NameStyle(
        "Cyrillic",
        female="Анна Мария Елена Ольга Наталья Ирина Татьяна Светлана Екатерина Юлия Любовь",
        male="Иван Сергей Александр Дмитрий Андрей Алексей Михаил Николай Владимир Павел Никита",
        consonants="бвгдзклмнпрст",
        vowels="аеиоу",
        feminine_form="[ая]$",
        feminine_ending="ова",
        masculine_ending="ов",
    ),
    NameStyle(
        "Greek",
        female="Μαρία Ελένη Κατερίνα Σοφία Βασιλική Αγγελική Δήμητρα Ειρήνη",
        male="Γιώργος Γιάννης Δημήτρης Νίκος Κώστας Παναγιώτης Χρήστος Βασίλης",
        consonants="βγδκλμνπρτ",
        vowels="αειο",
        feminine_form="[^ςσ]$",
        feminine_ending="ίδου",
        masculine_ending="ίδης",
    ),
    NameStyle(
        "Latin",
        female=(
            "Mary Patricia Jennifer Linda Elizabeth Barbara Susan Jessica Sarah Karen Emily Emma "
            "Olivia Alice Jane Anna Maria Laura Julia Sophie Ursula Sabine Monika Marie Nathalie "
            "Isabelle Carmen María Lucía Sofía Giulia Fatima Aisha Priya"
        ),
        male=(
            "James John Robert Michael William David Richard Joseph Thomas Charles Daniel Matthew "
            "Paul Peter George Hans Klaus Jürgen Stefan Wolfgang Pierre Jacques François Philippe "
            "José Juan Carlos Antonio Miguel Giovanni Marco Ahmed Mohammed Rahul"
        ),
        consonants="bdfgklmnprstvz",
        vowels="aeiou",
        feminine_form="[aá]$",
        feminine_ending="ina",
        masculine_ending="on",
    ),
)

# Replacement alphabet for each character class.
ALPHABETS = {
    r"\p{N}": "0123456789",
    r"\p{IsCyrillic}": "абвгдежзиклмнопрстуфхцчшэюя",
    r"\p{IsGreek}": "αβγδεζηθικλμνξοπρτυφχψω",
    r"\p{IsArabic}": "ابتثجحخدذرزسشصضطظعغفقكلمنهوي",
    r"\p{IsHebrew}": "אבגדהוזחטיכלמנסעפצקרשת",
    r"\p{IsDevanagari}": "कखगघचछजझटठडढतथदधनपफबभमयरलवशसह",
    r"\p{IsHiragana}": "あいうえおかきくけこさしすせそたちつてと",
    r"\p{IsKatakana}": "アイウエオカキクケコサシスセソタチツテト",
    r"\p{IsHangul}": "가나다라마바사아자차카타파하",
    r"\p{IsHan}": "天地玄黄宇宙洪荒日月盈昃辰宿列张",
    r"\p{L}": "abcdefghijklmnopqrstuvwxyz",
}

_GIVEN_NAMES = "|".join(
    name for style in NAME_STYLES for name in f"{style.female} {style.male}".split()
)
_TITLE = f"(?:{'|'.join(TITLES)})"
_CAPITALISED = r"(?:\p{Lu}\. )*+(?:\p{Lu}['’])?\p{Lu}\p{L}++"
# Match a title or common given name plus all capitalised words after it. A later title starts a new
# match, because its period would otherwise end the current match before the name that follows it.
PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}{{1,12}}+\.?[ -]\p{{Lu}}){WORD_START}"
    rf"(?:{_TITLE}\.?|{_GIVEN_NAMES})(?:[ -]{_CAPITALISED}){{1,2}}"
    rf"(?:[ -](?!{_TITLE}\.){_CAPITALISED})*+"
)
