SELECT * FROM updated_tape
