"""Writers: topic publishing and the keyed order stores."""
