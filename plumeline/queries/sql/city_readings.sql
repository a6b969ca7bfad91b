SELECT * FROM placed_readings WHERE city IS NOT NULL
