"""Promote rule settings tested in one schema to another."""

from __future__ import annotations

import logging

from pyspark.sql import functions as F

from cagewatch.sources.parameters import PARAMETERS, load_settings
from cagewatch.sources.specs import RULE_PARAMETERS
from cagewatch.sources.tables import Tables

logger = logging.getLogger(__name__)


def promote_settings(
    tables: Tables, source_schema: str, target_schema: str, rule_id: str
) -> bool:
    """Append a rule's settings from ``source_schema`` as the latest version in ``target_schema``.

    Returns True on success, or False if the source settings are missing or invalid. History is
    preserved, and all values are written to a single file so that no job sees a partial update.
    The parameter table must be a directory or a catalog table.
    """
    settings = load_settings(tables, source_schema, rule_id)
    if settings is None:
        logger.error(
            "Refused: rule %s has no valid settings in %s.", rule_id, source_schema
        )
        return False
    param_structs = [
        F.struct(
            (F.max("param_id") + id_offset).alias("param_id"),
            F.lit(target_schema).alias("env_schema"),
            F.lit(rule_id).alias("ruleid"),
            F.lit(param_name).alias("param_name"),
            F.lit(str(getattr(settings, field_name))).alias("param_value"),
            F.greatest(F.max("lastmoddate"), F.localtimestamp()).alias("lastmoddate"),
        )
        for id_offset, (field_name, (param_name, _)) in enumerate(
            PARAMETERS.items(), start=1
        )
    ]
    new_params_df = tables.read(RULE_PARAMETERS).agg(
        F.array(*param_structs).alias("change")
    )
    tables.append(RULE_PARAMETERS, new_params_df.select(F.inline("change")))
    return True
