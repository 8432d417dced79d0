-- Whether each phone number has an accepted layout.
SELECT driver, phone_number, regexp_full_match(phone_number, '[0-9]{10}|\([0-9]{3}\)[0-9]{3}-[0-9]{4}|\([0-9]{3}\) [0-9]{3} - [0-9]{4}|\([0-9]{3}\) [0-9]{3}-[0-9]{4}|[0-9]{3}\.[0-9]{3}\.[0-9]{4}') AS layout_ok FROM taxi_drivers
