-- Copy numbers 1..20 for each roster row of the shared name.
SELECT driver, age, copy::INTEGER AS copy FROM taxi_drivers, range(1, 21) t(copy) WHERE driver = 'Spare Roster Driver'
