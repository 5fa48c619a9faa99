"""Shared configuration for the five streaming jobs, loaded from a TOML file.

See ``wireloom.example.toml``. Unknown job names and options are rejected, so that a typo
cannot silently leave a default in effect.
"""

import tomllib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Any

from wireloom.domain.engines import IDS, VDS, WAF
from wireloom.domain.flows import FLOW_TOPICS
from wireloom.domain.scans import SCAN_TOPICS, ScanRules
from wireloom.sources.feeds import (
    FEED_TOPICS,
    FileSource,
    BatchLimit,
    KafkaSource,
    MessageSource,
)


class SettingsError(ValueError):
    """Raised when a setting is unknown, missing or invalid."""


@dataclass(frozen=True)
class JobSettings:
    """Settings for a single streaming job.

    ``messages_per_second`` limits the input rate, ``per_partition`` or in total; 0 disables it.
    ``fall_back_to`` sets where to resume if a saved offset has expired. Watchdogs monitor
    ``watched_topics`` for input activity, defaulting to the job's own ``topics``.
    """

    topics: Sequence[str]
    batch_seconds: float
    messages_per_second: float
    per_partition: bool = False
    fall_back_to: str = "newest"
    watched_topics: Sequence[str] = ()
    output: str | None = None

    def __post_init__(self) -> None:
        if not self.topics or str in (type(self.topics), type(self.watched_topics)):
            raise SettingsError("topics must be a list of at least one topic")
        if self.batch_seconds <= 0 or self.messages_per_second < 0:
            raise SettingsError(
                "batch_seconds must be above 0 and messages_per_second not below"
            )
        if self.fall_back_to not in ("newest", "oldest"):
            raise SettingsError("fall_back_to must be newest or oldest")

    @property
    def cap(self) -> BatchLimit | None:
        if not self.messages_per_second:
            return None
        max_messages = max(1, int(self.messages_per_second * self.batch_seconds))
        return BatchLimit(max_messages, self.per_partition)


DEFAULT_JOBS = {
    "IDS": JobSettings(
        IDS.topics, batch_seconds=5, messages_per_second=100, per_partition=True
    ),
    "VDS": JobSettings(
        VDS.topics, batch_seconds=5, messages_per_second=100, per_partition=True
    ),
    "WAF": JobSettings(
        WAF.topics, batch_seconds=5, messages_per_second=100, per_partition=True
    ),
    "FLOW": JobSettings(FLOW_TOPICS, batch_seconds=30, messages_per_second=800),
    "SCAN": JobSettings(
        SCAN_TOPICS,
        batch_seconds=10,
        messages_per_second=1000,
        watched_topics=FLOW_TOPICS,
    ),
}


def job_names(names: Iterable[str] = ()) -> list[str]:
    """Uppercase, deduplicate and validate job names. Return all jobs if ``names`` is empty."""
    selected = list(dict.fromkeys(name.upper() for name in names))
    _reject_unknown_names("job", selected, DEFAULT_JOBS)
    return selected or list(DEFAULT_JOBS)


@dataclass(frozen=True)
class Settings:
    source: MessageSource
    output: str
    jobs: Mapping[str, JobSettings]
    scan: ScanRules

    @classmethod
    def load(cls, path: str) -> "Settings":
        with open(path, "rb") as file:
            return cls.parse(tomllib.load(file))

    @classmethod
    def parse(cls, config: Mapping[str, Any]) -> "Settings":
        _reject_unknown_names(
            "option", config, ("output", "kafka", "files", "jobs", "scan")
        )
        if "output" not in config or ("kafka" in config) == ("files" in config):
            raise SettingsError(
                "name an output folder and exactly one of [kafka] and [files]"
            )
        jobs = dict(DEFAULT_JOBS)
        if "kafka" in config:
            source = _build_from_options(KafkaSource, config["kafka"])
        else:
            source = _build_from_options(FileSource, config["files"])
            _reject_unknown_names("feed", source.paths, FEED_TOPICS)
        for raw_name, options in config.get("jobs", {}).items():
            (name,) = job_names([raw_name])
            jobs[name] = _build_from_options(JobSettings, vars(jobs[name]) | options)
        return cls(
            source,
            config["output"],
            jobs,
            _build_from_options(ScanRules, config.get("scan", {})),
        )

    @property
    def monitoring(self) -> str:
        """The output directory for job logs and health checks."""
        return f"{self.output}/monitoring"

    def output_of(self, name: str) -> str:
        return self.jobs[name].output or f"{self.output}/{name.lower()}"


def _build_from_options(config_class: type, options: Mapping[str, Any]) -> Any:
    _reject_unknown_names(
        "option", options, [field.name for field in fields(config_class)]
    )
    try:
        return config_class(**options)
    except TypeError as exc:
        raise SettingsError(str(exc)) from exc


def _reject_unknown_names(
    kind: str, names: Iterable[str], allowed: Iterable[str]
) -> None:
    if unknown := sorted(set(names).difference(allowed)):
        raise SettingsError(
            f"unknown {kind} {', '.join(unknown)}; known are {', '.join(allowed)}"
        )
