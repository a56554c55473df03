"""The ten reporting marts, plus the roll-ups and cube used by dashboards."""
