"""Pseudonymization of patient chart numbers. The raw layer keeps the originals; hashing is applied downstream."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, SparkSession, functions as F

from supplytrace.session import create_small_df

# String values that enable a boolean setting.
TRUTHY_VALUES = ("1", "true", "yes", "on")

# This value is public and only suitable for demos. Production deployments must supply their own pepper.
DEMO_PEPPER = "sal-de-prueba"


@dataclass(frozen=True)
class PrivacyConfig:
    """Whether to hash chart numbers, and the secret pepper that protects the hashes from brute-force attacks."""

    pseudonymize: bool = False
    pepper: str = field(default="", repr=False)

    def __post_init__(self) -> None:
        if self.pseudonymize and not self.pepper.strip():
            raise ValueError("Pseudonyms need a pepper, and none was given.")

    @classmethod
    def from_settings(cls, flag: str | None, pepper: str | None) -> PrivacyConfig:
        """Build a config from string settings, such as environment variables. An unset flag disables hashing."""
        return cls((flag or "").strip().lower() in TRUTHY_VALUES, pepper or "")

    def patient_ref(self, spark: SparkSession, chart_number: Column) -> Column:
        """Return the chart number or, if pseudonymizing, the SHA-256 hex digest of it with the pepper appended.

        The pepper is passed as a scalar subquery. A literal would appear in every query plan
        and leak into event logs and error messages.
        """
        if not self.pseudonymize:
            return chart_number
        pepper_subquery = create_small_df(
            spark, [(self.pepper.strip(),)], "secret string"
        ).scalar()
        return F.sha2(F.concat(chart_number, pepper_subquery), 256)


NO_PSEUDONYMIZATION = PrivacyConfig()
