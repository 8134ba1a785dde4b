"""Classification of free-text job titles into standardized roles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, lower, regexp_replace, replace, when

from exemptlake.functions.columns import ColumnOrName

# Keyword and abbreviation patterns for each role. The first matching role takes precedence.
_DIRECTOR_PATTERN = "dir(ector)?"
_ASSISTANT_PATTERN = "(assistant|asst)"
_DEPARTMENT_PATTERN = (
    "nursing|pharmacy|programs?|development|clinic(al)?|services|resources|hr|it|marketing|"
    "facilities|quality|research|dental|lab(oratory)?"
)
ROLE_PATTERNS = (
    ("former", "former|past|emeritus|thru|through|until"),
    (
        "other",
        f"({_ASSISTANT_PATTERN}|secretary|advisor) to|(exec|executive|administrative) {_ASSISTANT_PATTERN}",
    ),
    (
        "department_head",
        f"(deputy|associate|assoc|{_ASSISTANT_PATTERN}) (exec(utive)? )?{_DIRECTOR_PATTERN}",
    ),
    ("chief_executive", f"ceo|chief exec(utive)?|exec(utive)? {_DIRECTOR_PATTERN}"),
    ("board", f"committee|{_DIRECTOR_PATTERN} of (the )?board"),
    ("finance", "cfo|chief financial|finance|controller|comptroller"),
    ("operations", "coo|chief operating|operations|administrator"),
    (
        "medical_lead",
        f"cmo|cno|chief medical|chief nursing|med(ical)? {_DIRECTOR_PATTERN}",
    ),
    ("vice_president", "[aes]?vp|vice ?pres(ident)?"),
    ("president", "pres(ident)?"),
    (
        "department_head",
        f"({_DIRECTOR_PATTERN}|head) (of|{_DEPARTMENT_PATTERN})|({_DEPARTMENT_PATTERN}) {_DIRECTOR_PATTERN}|manager",
    ),
    ("clinician", "physician|surgeon|dentist|psychiatrist|pharmacist|nurse"),
    (
        "board",
        f"trustee|{_DIRECTOR_PATTERN}|board|chair(man|woman|person)?|secretary|treas(urer)?",
    ),
)


def classify_role(title: ColumnOrName) -> Column:
    """Map a title to a ``ROLE_PATTERNS`` role or ``other``, ignoring case and punctuation."""
    normalized = regexp_replace(lower(replace(title, lit("."))), r"[^a-z0-9]+", " ")
    matches = (
        when(normalized.rlike(rf"\b({pattern})\b"), role)
        for role, pattern in ROLE_PATTERNS
    )
    return coalesce(*matches, lit("other"))
