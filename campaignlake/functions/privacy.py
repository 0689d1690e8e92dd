"""Pseudonymization and masking of personal data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from campaignlake.functions.text import ascii_lower


def pseudonymize(identifier: Column | str, salt: str) -> Column:
    """Return the SHA-256 hex digest of the salt followed by the identifier, preserving nulls."""
    if not salt:
        raise ValueError(
            "pseudonyms need a salt: unsalted ones can be reversed by hashing known identifiers"
        )
    return F.sha2(F.concat(F.lit(salt), identifier), 256)


def normalize_email(email: Column | str) -> Column:
    """Trim and lowercase an email address. Return null unless it has exactly one '@' with text on both sides."""
    normalized = ascii_lower(F.trim(email))
    return F.when(normalized.rlike(r"\A[^@]+@[^@]+\z"), normalized)


def email_domain(email: Column | str) -> Column:
    return F.substring_index(email, "@", -1)


def masked_email(email: Column | str) -> Column:
    """Mask a valid email address, keeping only its first character and domain."""
    return F.concat(F.substring(email, 1, 1), F.lit("***@"), email_domain(email))
