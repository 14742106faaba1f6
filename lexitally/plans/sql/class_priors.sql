SELECT label, prior FROM classes
