"""Names and parameters shared by every job.

A :class:`FleetSpec` says which columns hold the entity key, the time, the sensor
signals and the event codes, and how wide the feature buckets and frames are. The
defaults describe the fleet tables (telemetry, errors, maint, failures, machines).
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class FleetSpec:
    key: str = "machineID"
    time: str = "datetime"
    # Sensor columns of the telemetry table, in feature order.
    signals: tuple[str, ...] = ("volt", "rotate", "pressure", "vibration")
    # Valid codes of each event table, compared exactly (case and spaces matter).
    error_codes: tuple[str, ...] = ("error1", "error2", "error3", "error4", "error5")
    components: tuple[str, ...] = ("comp1", "comp2", "comp3", "comp4")
    models: tuple[str, ...] = ("model1", "model2", "model3", "model4")
    # Feature buckets are this many hours wide and labeled by their end.
    bucket_hours: int = 3
    # Trailing frames span this many hourly steps, the current one included.
    frame_hours: int = 24
    # A failure labels its own row and this many earlier feature rows of its machine.
    horizon_steps: int = 7
    no_failure: str = "none"
    label: str = "failure"

    @property
    def classes(self) -> tuple[str, ...]:
        """Failure classes in code-point order ('comp1' < ... < 'none')."""
        return tuple(sorted((*self.components, self.no_failure)))

    def mean_3h(self, s: str) -> str:
        return f"{s}mean_{self.bucket_hours}h"

    def sd_3h(self, s: str) -> str:
        return f"{s}sd_{self.bucket_hours}h"

    def mean_24h(self, s: str) -> str:
        return f"{s}mean_{self.frame_hours}h"

    def sd_24h(self, s: str) -> str:
        return f"{s}sd_{self.frame_hours}h"

    @property
    def sensor_features(self) -> list[str]:
        """The 16 sensor features: 3 h means, 3 h deviations, 24 h means, 24 h deviations."""
        return (
            [self.mean_3h(s) for s in self.signals]
            + [self.sd_3h(s) for s in self.signals]
            + [self.mean_24h(s) for s in self.signals]
            + [self.sd_24h(s) for s in self.signals]
        )

    @property
    def error_count_columns(self) -> list[str]:
        return [f"{e}count" for e in self.error_codes]

    @property
    def feature_names(self) -> list[str]:
        """The model's column contract: 27 features in the order scoring expects."""
        return (
            self.sensor_features
            + self.error_count_columns
            + list(self.components)
            + ["model", "age"]
        )

    @property
    def numeric_features(self) -> list[str]:
        """Every feature except the categorical machine model."""
        return [f for f in self.feature_names if f != "model"]


DEFAULT_SPEC = FleetSpec()
