-- Roster rows carrying the shared name.
SELECT count(*)::BIGINT AS n FROM taxi_drivers WHERE driver = 'Spare Roster Driver'
