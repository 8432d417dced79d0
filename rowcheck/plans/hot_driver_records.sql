-- Every roster row of the shared name.
SELECT * FROM taxi_drivers WHERE driver = 'Spare Roster Driver'
