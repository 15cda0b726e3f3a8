"""Parse and validate a single playbook document for execution."""

import hmac
import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from playlake.functions.paths import FOLDER_NAMES_BY_TITLE
from playlake.plans.store import checked_path_part
from playlake.plans.walks import first_visits


class PlaybookRejectedError(ValueError):
    """Raised when a document is rejected before execution; ``verdict`` uses the same reason codes as intake."""

    def __init__(self, verdict: str):
        super().__init__(f"playbook refused: {verdict}")
        self.verdict = verdict


@dataclass(frozen=True)
class Playbook:
    """The IDs, jobs and metadata of an analysis. Each job is stored as a parsed JSON object."""

    database_id: str
    analysis_id: str
    listed_jobs: Sequence[Mapping]
    metadata: Mapping[str, str | None]

    @classmethod
    def read(cls, document: str | Mapping, token: str) -> "Playbook":
        """Parse a playbook from a JSON string or mapping, verifying that its token matches ``token``."""
        try:
            payload = json.loads(document) if isinstance(document, str) else document
        except json.JSONDecodeError as error:
            raise PlaybookRejectedError("malformed") from error
        if not isinstance(payload, Mapping):
            raise PlaybookRejectedError("malformed")
        provided_token = payload.get("token")
        if not (
            token
            and isinstance(provided_token, str)
            and hmac.compare_digest(provided_token.encode(), token.encode())
        ):
            raise PlaybookRejectedError("wrong_token")
        ids = [
            _parse_identifier(payload.get(key))
            for key in ("database-id", "analysis-id")
        ]
        if not isinstance(payload.get("jobs"), list):
            raise PlaybookRejectedError("no_jobs")
        jobs = [
            job
            for job in payload["jobs"]
            if isinstance(job, Mapping) and type(job.get("step")) is int
        ]
        if not all(map(_is_well_typed, jobs)):
            raise PlaybookRejectedError("malformed")
        return cls(*ids, jobs, _stringify_values(payload.get("metadata")))

    @property
    def folder(self) -> str:
        """The relative path of the analysis folder."""
        return f"{self.database_id}/analysis-{self.analysis_id}"

    def jobs_in_order(self) -> list[Mapping]:
        """Return each job reachable from a start step once, depth-first, using the last job listed per step."""
        jobs_by_step = {job["step"]: job for job in self.listed_jobs}
        successors = {
            step: [dst for dst in job.get("next") or () if dst and dst in jobs_by_step]
            for step, job in jobs_by_step.items()
        }
        start_steps = [
            step for step, job in jobs_by_step.items() if job.get("from") == 0
        ]
        return [jobs_by_step[step] for step in first_visits(successors, start_steps)]

    def output_folder(self, job: Mapping) -> str | None:
        """Return the job's output folder, or None if its job type has none."""
        prefix = FOLDER_NAMES_BY_TITLE.get(job.get("title"))
        return prefix and f"{self.folder}/{prefix}-{job['step']}"

    def drawn_column(self, step: int) -> str | None:
        """Return the column to plot for ``step``, taken from the first job listed for that step."""
        name = next(job for job in self.listed_jobs if job["step"] == step).get(
            "column"
        )
        return name.lower() if isinstance(name, str) else None


def get_setting(job: Mapping, name: str):
    """Return an optional job setting, or None if unset. Clients that must send every field use ``false`` for unset."""
    value = job.get(name)
    return None if value is False else value


def _is_well_typed(job: Mapping) -> bool:
    """Check that the title and step links have the types required for traversal; any of them may be null."""
    next_steps = job.get("next") or []
    if not isinstance(job.get("title"), str | None) or not isinstance(next_steps, list):
        return False
    return all(
        link is None or type(link) is int for link in (job.get("from"), *next_steps)
    )


def _parse_identifier(value: object) -> str:
    if type(value) not in (str, int):
        raise PlaybookRejectedError("no_id")
    try:
        return checked_path_part(str(value).lower())
    except ValueError as error:
        raise PlaybookRejectedError("no_id") from error


def _stringify_values(metadata: object) -> dict[str, str | None]:
    entries = metadata.items() if isinstance(metadata, Mapping) else ()
    return {
        key: value if value is None or isinstance(value, str) else json.dumps(value)
        for key, value in entries
    }
