"""JSON configuration for the fill policy and the staging and production environments."""

import json
from dataclasses import dataclass, field
from pathlib import Path

from panelmend.policy import DEFAULT_POLICY, Policy
from panelmend.service.calls import SECONDS_PER_REQUEST, Service
from panelmend.service.transport import HttpTransport
from panelmend.sinks.audit_log import ACCEPTED
from panelmend.sinks.publisher import Target


@dataclass(frozen=True)
class Environment:
    """Settings for a target directory and its optional web service.

    The config file never stores API keys, only the names of environment variables that hold them.
    """

    name: str
    folder: str | None = None
    base_url: str | None = None
    read_key_variable: str = "PANELMEND_READ_KEY"
    write_key_variable: str = "PANELMEND_WRITE_KEY"
    seconds_per_cell: float = SECONDS_PER_REQUEST
    connections: int = 4
    retries: int = 2
    log_kind: str = ACCEPTED

    def target(self) -> Target:
        """Return the publishing target for this environment's releases."""
        service = self._service(self.write_key_variable, self.seconds_per_cell)
        return Target(self.folder, self.name, service, log_kind=self.log_kind)

    def source(self) -> Service:
        """Return the service to pull this environment's data from. Reads are not rate limited."""
        service = self._service(self.read_key_variable, 0)
        if service is None:
            raise ValueError(
                f"the {self.name} environment has no base_url to pull from"
            )
        return service

    def _service(self, key_variable: str, seconds_per_request: float) -> Service | None:
        if not self.base_url:
            return None
        transport = HttpTransport(self.base_url, key_variable)
        return Service(transport, seconds_per_request, self.connections, self.retries)


@dataclass(frozen=True)
class Config:
    """A parsed configuration file. Omitted settings use their defaults."""

    policy: Policy = DEFAULT_POLICY
    environments: dict[str, Environment] = field(default_factory=dict)

    @classmethod
    def load(cls, path: str) -> "Config":
        """Load the config file at ``path``, raising ``ValueError`` on unknown settings."""
        sections = json.loads(Path(path).read_text(encoding="utf-8"))
        policy_kwargs = {
            name: tuple(value) if isinstance(value, list) else value
            for name, value in sections.pop("policy", {}).items()
        }
        try:
            environments = {
                name: Environment(name, **settings)
                for name, settings in sections.pop("environments", {}).items()
            }
            return cls(
                Policy(**policy_kwargs) if policy_kwargs else DEFAULT_POLICY,
                environments,
                **sections,
            )
        except TypeError as error:
            raise ValueError(f"{path}: {error}") from None

    def environment(self, name: str) -> Environment:
        """Return the named environment, defaulting to one with no directory or service."""
        return self.environments.get(name, Environment(name))
